"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs only catch what is bad everywhere: very short texts and texts that are
mostly repetition. For the other measures a mergeable quantile sketch per language and
source tells what is usual there, and a document fails when it lies far outside. The
sketches of a language's sources merge into one, whose thresholds count the more, the
fewer documents a group has.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import join_groups, words

SYMBOLS = "#*$%&|<>"
# Measures with a threshold, and the least distance above the upper quartile at which
# a value counts as unusual, since in many groups nearly all values are equal.
MEASURES = {"symbols_per_word": 0.1, "capital_share": 0.1, "repeated_line_share": 0.2}
RANGE = 1.02  # greatest by smallest value of a sketch's range
FENCE = 3.0  # quartile distances above the upper quartile
EVEN_GROUP = 50  # documents at which a group's own thresholds count as much as its language's


def with_repeated_words(df: DataFrame, tokens: str, name: str, width: int = 3) -> DataFrame:
    """Add ``name``: words of the array ``tokens`` that lie in a window of ``width`` words
    found twice or more in the array.

    Windows are compared by a 64-bit hash. They are sorted within the row, so that
    equal ones are neighbours and the work grows almost in proportion to the text.
    """
    rest = lambda a, start: F.slice(a, start, F.greatest(F.size(a), F.lit(1)))
    df = df.withColumn("_hashes", F.transform(tokens, lambda w: F.xxhash64(w)))
    windows = F.col("_hashes")
    for k in range(1, width):
        windows = F.zip_with(windows, rest(F.col("_hashes"), k + 1), lambda a, b: F.xxhash64(a, b))
    df = df.withColumn("_windows", F.slice(windows, 1, F.greatest(F.size("_hashes") - (width - 1), F.lit(0))))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    df = df.withColumn("_sorted", F.array_sort(F.when(some, placed).otherwise(F.slice(placed, 1, 0))))
    df = df.withColumn("_as_next", F.zip_with("_sorted", rest(F.col("_sorted"), 2),
                                              lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))))
    either = F.zip_with("_as_next", F.concat(F.array(F.lit(False)), "_as_next"), or_)
    starts = F.zip_with("_sorted", either, lambda s, again: F.when(again, s["i"]))
    df = df.withColumn("_starts", F.array_sort(F.array_compact(starts)))
    covered = F.zip_with("_starts", rest(F.col("_starts"), 2),
                         lambda a, b: F.least(F.coalesce(b - a, F.lit(width)), F.lit(width)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return df.withColumn(name, total).drop("_hashes", "_windows", "_sorted", "_as_next", "_starts")


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, characters, signs, lines and repetition; all 0 for null and empty texts."""
    whole = F.coalesce(F.col(text), F.lit(""))
    without = lambda chars: F.length(F.translate(whole, chars, ""))
    long = lambda c: c.cast("long")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    df = (docs.withColumn("_words", words(whole)).withColumn("_lines", lines)
          .withColumn("n_words", long(F.size("_words")))
          .withColumn("word_chars", long(without(" \t\n\x0b\x0c\r")))
          .withColumn("n_symbols", long(F.length(whole) - without(SYMBOLS)))
          .withColumn("n_capitals", long(F.length(whole) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")))
          .withColumn("n_lines", long(F.size("_lines")))
          .withColumn("n_dup_lines", long(F.size("_lines") - F.size(F.array_distinct("_lines")))))
    return with_repeated_words(df, "_words", "n_repeat_words").drop("_words", "_lines")


def with_measures(df: DataFrame) -> DataFrame:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return (df.withColumn("symbols_per_word", share("n_symbols", "n_words"))
            .withColumn("capital_share", share("n_capitals", "word_chars"))
            .withColumn("repeated_line_share", share("n_dup_lines", "n_lines")))


def quantile_sketches(measured: DataFrame, lang: str, source: str) -> DataFrame:
    """How many rows of each language and source have a measure within each narrow range of values.

    Ranges grow with the values, so a quantile is off by 1% at most and a sketch stays small.
    Counts of the same range add up: sketches merge exactly, in any order.
    """
    bin_of = lambda m: F.when(F.col(m) > 0, F.ceil(F.log(m) / math.log(RANGE))).cast("int")
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), bin_of(m).alias("bin")) for m in MEASURES]))
    rows = measured.select(F.col(lang).alias("_lang"), F.col(source).alias("_source"), each.alias("_m"))
    return rows.groupBy("_lang", "_source", "_m.measure", "_m.bin").agg(F.count(F.lit(1)).alias("n"))


def fences(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows (``_n``) and upper fence of each measure, for the merged sketches of each of ``keys``."""
    merged = sketches.groupBy(*keys, "measure", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "measure")
    value = F.coalesce(2 * F.pow(F.lit(RANGE), F.col("bin")) / (1 + RANGE), F.lit(0.0))  # no bin: 0
    ranked = merged.select(*keys, "measure", value.alias("value"), F.sum("n").over(group).alias("_n"),
                           F.sum("n").over(group.orderBy(F.col("bin").asc_nulls_first())).alias("upto"))
    quartile = lambda q: F.min(F.when(F.col("upto") >= q * F.col("_n"), F.col("value")))
    least = F.element_at(F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair]), F.col("measure"))
    found = ranked.groupBy(*keys, "measure").agg(F.max("_n").alias("_n"), quartile(0.25).alias("low"), quartile(0.75).alias("high"))
    return found.select(*keys, "measure", "_n", (F.col("high") + F.greatest(least, FENCE * (F.col("high") - F.col("low")))).alias(name))


def adaptive_thresholds(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source with ``max_<measure>`` for each measure; equal rows give equal thresholds."""
    sketches = quantile_sketches(measured, lang, source)
    by_source = fences(sketches, ["_lang", "_source"], "own")
    by_lang = fences(sketches, ["_lang"], "usual").select(F.col("_lang").alias("_of"), F.col("measure").alias("_measure"), "usual")
    both = by_source.join(by_lang, F.col("_lang").eqNullSafe(F.col("_of")) & (F.col("measure") == F.col("_measure")))
    weight = F.col("_n") / (F.col("_n") + EVEN_GROUP)
    limit = weight * F.col("own") + (1 - weight) * F.col("usual")
    return both.groupBy("_lang", "_source").agg(*[F.max(F.when(F.col("measure") == m, limit)).alias(f"max_{m}") for m in MEASURES])


def judge(counted: DataFrame, lang: str = "lang", source: str = "source", row_id: str = "doc_id") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their text counts.

    Null languages and sources are groups like any other. The thresholds come from all
    rows, so ``counted`` is read twice; pass a stored table.
    """
    measured = with_measures(counted.drop("base_failed", "kept"))
    limits = adaptive_thresholds(measured, lang, source)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    unusual = reduce(or_, [F.col(m) > F.col(f"max_{m}") for m in MEASURES])
    same = F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source"))
    joined = join_groups(measured, limits, same, row_id)
    return (joined.withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & ~unusual)
            .drop("_lang", "_source", *MEASURES))
