"""Answers over lookbacks from small summaries of each day.

Both summaries merge: those of several days give the answer for all of them together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.plans.watchlist import daily_hashtag_counts, topics_of
from postlens.sources.daily import only_day, read_days, store_days, with_lookbacks

LEAST_SHARE = 0.01  # of all hashtag occurrences in a lookback
# A day keeps the tokens with at least this share of its occurrences: 20,000 at most. What
# the other days lose of a leader is below half a hundredth of its occurrences.
KEPT_SHARE = LEAST_SHARE / 200
# 2 ** 16 registers: a standard error of 0.4%, and next to none for small numbers.
SKETCH_BITS = 16


def store_hashtag_days(posts: DataFrame, path: str, day: dt.date | None = None) -> None:
    """Store the frequent hashtags of ``day``, or of every day of ``posts``, below ``path``.

    A row without a token has the day's total.
    """
    counts = daily_hashtag_counts(only_day(posts, day))
    totals = counts.groupBy("day").agg(F.sum("occurrences").alias("total"))
    frequent = counts.join(totals, "day").where(F.col("occurrences") >= F.col("total") * KEPT_SHARE).drop("total")
    store_days(frequent.unionByName(totals.select("day", F.lit(None).cast("string").alias("token"), F.col("total").alias("occurrences"))), path)


def hashtag_leaders(spark: SparkSession, path: str) -> DataFrame:
    """Hashtags with a hundredth or more of all occurrences in each lookback, from stored days.

    ``occurrences`` is at most half a hundredth below the exact number. A token that just
    misses the share may appear too.
    """
    days = read_days(spark, path, "day date, token string, occurrences long")
    sums = with_lookbacks(days, days).groupBy("last_day", "interval_label", "token").agg(F.sum("occurrences").alias("occurrences"))
    totals = sums.where("token is null").select("last_day", "interval_label", F.col("occurrences").alias("total"))
    return (sums.where("token is not null").join(totals, ["last_day", "interval_label"])
            .where(F.col("occurrences") >= F.col("total") * (LEAST_SHARE - KEPT_SHARE))
            .select("last_day", "interval_label", "token", F.col("occurrences").cast("double").alias("occurrences")))


def store_reach_days(posts: DataFrame, topic_terms: DataFrame, path: str, day: dt.date | None = None) -> None:
    """Store a sketch of the distinct authors per topic for ``day``, or for every day of ``posts``.

    ``posts`` has ``author``, ``day`` and ``text``. A row without a topic is about all posts.
    """
    topics = F.concat(topics_of(F.col("text"), topic_terms), F.array(F.lit(None).cast("string")))
    rows = only_day(posts, day).select("day", "author", F.explode(topics).alias("topic"))
    store_days(rows.groupBy("topic", "day").agg(F.hll_sketch_agg("author", SKETCH_BITS).alias("authors")), path)


def topic_reach(spark: SparkSession, path: str) -> DataFrame:
    """Distinct authors per topic and lookback, estimated from stored days."""
    days = read_days(spark, path, "topic string, day date, authors binary")
    merged = (with_lookbacks(days.where("topic is not null"), days.select("day")).groupBy("topic", "last_day", "interval_label")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("authors")))
    return merged.where("authors > 0")
