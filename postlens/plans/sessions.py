"""Posting sessions: runs of an author's posts without a long pause between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.messages import first_deliveries, status_rows


def merged_sessions(sessions: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Join sessions of the same ``keys`` that start at most the gap after the one before ended."""
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    pause_ends = F.timestamp_add("SECOND", F.lit(gap_seconds), F.lag("ended_at").over(in_order))
    opens = F.coalesce(F.col("started_at") > pause_ends, F.lit(True)).cast("int")
    numbered = sessions.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(in_order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("posts").alias("posts")).drop("_session")


def author_sessions(raw: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each author's sessions: ``started_at`` and ``ended_at`` in UTC and the number of ``posts``.

    Repeated deliveries of a message count once. Sessions are formed within each day first,
    so an account that posts around the clock is spread over its days; what is left of a
    day then joins across midnight.
    """
    parsed = status_rows(first_deliveries(raw.where(F.col("author").isNotNull())), ["author", "arrived_at"])
    arrived = F.timestamp_add("MICROSECOND", F.unix_micros("arrived_at"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    at = F.coalesce("s.ts", arrived)
    posts = parsed.where(F.col("s.text").isNotNull()).groupBy("author", at.alias("started_at")).agg(F.count(F.lit(1)).alias("posts"))
    single = posts.select("author", F.to_date("started_at").alias("_day"), "started_at", F.col("started_at").alias("ended_at"), "posts")
    daily = merged_sessions(single, ["author", "_day"], gap_seconds).drop("_day")
    return merged_sessions(daily, ["author"], gap_seconds).select("author", "started_at", "ended_at", "posts")
