"""Trends over the archive: which hashtags rise on one day against the week before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.functions.dates import resolve_as_of
from postlens.operators.ranking import rank_within

PRIOR_DAYS = 6


def hashtag_trend(posts: DataFrame, as_of: dt.date | str | None = None,
                  prior_days: int = PRIOR_DAYS) -> DataFrame:
    """Hashtag occurrences on ``as_of`` against their daily mean over the days before.

    ``posts`` are English, emoji-free posts. Hashtags are counting tokens that
    contain ``#``. Every hashtag seen in the span appears once, ranked by
    ``rise`` (day count minus prior daily mean) descending, then token.
    """
    day = resolve_as_of(as_of)
    first = day - dt.timedelta(days=prior_days)
    span = posts.filter(F.col("day").between(F.lit(first), F.lit(day)))
    kept = F.filter(T.counting_tokens(F.col("text")), lambda t: t.contains("#"))
    tokens = span.select("day", F.explode(kept).alias("token"))
    on_day = F.col("day") == F.lit(day)
    counts = tokens.groupBy("token").agg(
        F.count_if(on_day).cast("bigint").alias("last_day"),
        (F.count_if(~on_day) / F.lit(float(prior_days))).alias("prior_mean"),
    )
    counts = counts.withColumn("rise", F.col("last_day") - F.col("prior_mean"))
    ranked = rank_within(counts, [], [F.col("rise").desc(), F.col("token").asc()])
    return ranked.select("rank", "token", "last_day", "prior_mean", "rise")
