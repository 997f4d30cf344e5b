"""Results kept per day, so that a new day is added by reading only that day's posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import INTERVAL_LABELS, lookback_days
from postlens.sources.archive import filesystem


def store_days(rows: DataFrame, path: str, sort_by: str | None = None) -> None:
    """Add rows to one folder per ``day`` below ``path``; days stored earlier stay as they are.

    ``sort_by`` orders the rows within a file, so that a search for few values skips most of it.
    """
    fs, _ = filesystem(rows.sparkSession, path)
    if fs.exists(rows.sparkSession._jvm.org.apache.hadoop.fs.Path(path)):
        rows = rows.join(read_days(rows.sparkSession, path, "day date").distinct(), "day", "left_anti")
    placed = rows.hint("rebalance", "day")
    if sort_by:
        placed = placed.sortWithinPartitions("day", sort_by)
    placed.write.mode("append").partitionBy("day").parquet(path)


def read_days(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored rows of all days; ``schema`` declares the columns as ``name type, ...``."""
    return spark.read.schema(schema).parquet(path).select([column.split()[0] for column in schema.split(",")])


def only_day(posts: DataFrame, day: dt.date | None) -> DataFrame:
    """The posts of one day, or all posts for None."""
    return posts if day is None else posts.where(F.col("day") == F.lit(day))


def with_lookbacks(daily: DataFrame, last_days: DataFrame) -> DataFrame:
    """Each row of ``daily`` once for every lookback that covers its day.

    Lookbacks end on each of ``last_days`` (``day``) and have one of the interval labels.
    """
    covered = F.array(*(F.struct(F.lit(label).alias("interval_label"), F.lit(k).alias("later"))
                        for label in INTERVAL_LABELS for k in range(lookback_days(label))))
    rows = daily.select("*", F.explode(covered).alias("_of"))
    rows = rows.select(F.date_add("day", F.col("_of.later")).alias("last_day"), "_of.interval_label", *daily.columns)
    return rows.join(last_days.select(F.col("day").alias("last_day")).distinct(), "last_day", "left_semi")
