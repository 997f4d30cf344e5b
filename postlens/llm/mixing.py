"""Mix sources to target weights by weighted sampling without replacement.

A source's target may exceed what it holds. Complete passes over the source come
first; the rest of the target is filled by Efraimidis-Spirakis sampling: every
document draws an exponential key divided by its quality weight, and the documents
with the smallest keys are taken until their sizes reach the rest.

The smallest keys are found without sorting a source. Sizes are summed per source
and narrow range of keys, the running sums show in which range the budget ends, and
only that range is summed document by document. A source that holds a third of the
corpus therefore never meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import join_groups, words

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
KEY_RANGES = 256  # per factor e of the key; one holds under 0.2% of a source


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.size(words(text)).cast("long")


def text_weight(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the fewer signs of markup and shouting, the higher."""
    length = F.greatest(F.length(text), F.lit(1))
    noise = length - F.length(F.translate(text, "#*$%&|<>!ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 2 * noise / length), F.lit(0.1))


def sampling_key(row_id: Column, weight: Column, seed: int) -> Column:
    """An exponential draw with rate ``weight``, the same in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 11) + 0.5) / float(1 << 53)
    return -F.ln(uniform) / weight


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources by code point, null last, take ``weights`` in turn and share the sum of all
    sizes. No target exceeds ``most`` times its source; the excess goes to the others
    by weight. In the order of room per weight, the sources that are full come first,
    so one running sum finds the share per weight that is left for the rest.
    """
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    room = F.col("source_size") * most
    by_room = Window.orderBy(room / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0))
    shares = ranked.withColumn("_share", left / F.sum("_weight").over(after))
    full = room <= F.col("_weight") * F.col("_share")
    share = F.max(F.when(~full, F.col("_share"))).over(everything)
    return (shares.withColumn("target", F.when(full, room.cast("double")).otherwise(F.col("_weight") * share))
            .drop("_weight", "_share"))


def mix_sources(docs: DataFrame, row_id: str = "doc_id", source: str = "source", size: str = "size",
                weight: str = "weight", seed: int = 7, weights: Sequence[int] = WEIGHTS,
                most: int = MOST_PASSES) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    ``size`` and ``weight`` name columns without nulls; weights are above 0. Documents
    without a source form a source of their own. Rows with the same id share their
    draw and are taken or left together. A document of size 0 is taken as its draw
    says. No document is taken more than ``most`` times. An empty table stays empty.
    """
    drawn = (docs.drop("source_size", "target", "copies")
             .withColumn("_key", sampling_key(F.col(row_id), F.col(weight), seed))
             .withColumn("_range", F.floor(F.ln("_key") * KEY_RANGES).cast("int")))
    facts = drawn.select(F.col(source).alias("source"), F.col(size).alias("size"), "_key", "_range")
    ranges = facts.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = (targets.withColumn("_passes", passes)
               .withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size")))

    # The range of keys in which a source's rest is used up.
    up_to = Window.partitionBy("source").orderBy("_range")
    same = F.col("t.source").eqNullSafe(F.col("r.source"))
    sums = ranges.withColumn("_sum", F.sum("_size").over(up_to))
    last = (sums.alias("r").join(targets.alias("t"), same).where("_sum > _rest")
            .groupBy("r.source", "_rest").agg(F.min(F.struct("_range", F.expr("_sum - _size").alias("before"))).alias("_last"))
            .select(F.col("source"), "_rest", "_last.*"))
    # In that range, a document is taken if more than half of it fits.
    inside = (facts.alias("r").join(last.alias("t"), same & (F.col("r._range") == F.col("t._range")))
              .groupBy("t.source", "_rest", "before", "_key").agg(F.sum("size").alias("_size")))
    sums = inside.withColumn("_sum", F.col("before") + F.sum("_size").over(Window.partitionBy("source").orderBy("_key")))
    key = sums.where(F.expr("_sum - _size / 2 <= _rest")).groupBy("source").agg(F.max("_key").alias("_last_key"))
    cuts = (targets.alias("t")
            .join(last.select("source", F.col("_range").alias("_last_range")).alias("r"), same, "left")
            .join(key.alias("k"), F.col("t.source").eqNullSafe(F.col("k.source")), "left")
            .select(F.col("t.source").alias("_source"), "source_size", "target", "_passes", "_last_range", "_last_key"))
    chosen = (F.col("_range") < F.col("_last_range")) | (
        (F.col("_range") == F.col("_last_range")) & F.coalesce(F.col("_key") <= F.col("_last_key"), F.lit(False)))
    # Without a last range the rest takes the whole source.
    chosen = F.coalesce(chosen, F.lit(True))
    return (join_groups(drawn, cuts, F.col(source).eqNullSafe(F.col("_source")), row_id)
            .withColumn("copies", F.least(F.col("_passes") + chosen.cast("int"), F.lit(most)))
            .drop("_source", "_key", "_range", "_passes", "_last_range", "_last_key"))
