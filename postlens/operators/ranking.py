"""Exact, distributed ranking.

A global ``row_number`` window would pull every row into one task. Instead the
rows are range-partitioned and sorted by (group, order), and the sorted result is
checkpointed so partitions and positions stay fixed. Each row's rank is then its
position in its partition plus the number of rows of its group in earlier
partitions; that offset table has at most one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpoint_root


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                name: str = "rank", kind: str = "int") -> DataFrame:
    """Add ``name``: 1, 2, ... within each group, following ``order``.

    ``kind`` is the rank's type; groups of two billion rows and more need ``long``.
    ``order`` must be a total order within a group for ranks to be reproducible.
    The result comes out sorted by group and rank.
    """
    checkpoint_root(df.sparkSession)
    group_cols = [F.col(g) for g in groups]
    ordered = df.orderBy(*[c.asc() for c in group_cols], *order)
    stored = ordered.checkpoint(eager=True)
    located = stored.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    spans = located.groupBy(*groups, "_part").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    spans = spans.drop("_n")
    keys = [*groups, "_part"]
    joined = located.join(spans, on=keys, how="inner")
    rank = (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast(kind)
    return joined.withColumn(name, rank).drop("_part", "_pos", "_first", "_before")


def by_count_then_token() -> list[Column]:
    """Occurrences descending, then token ascending by code point."""
    return [F.col("occurrences").desc(), F.col("token").asc_nulls_first()]


def rank_counts(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Rank token counts by occurrences descending, then token ascending."""
    ranked = rank_within(counts, groups, by_count_then_token())
    return ranked.select(*groups, "rank", "token", "occurrences")
