"""Row-level operators over posts: filters, projections and text cleaning."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.functions.dates import lookback_range
from postlens.functions.match import any_keyword, checked_patterns


def filter_language(posts: DataFrame, languages: Iterable[str] = ("en",)) -> DataFrame:
    """Keep posts whose language code equals one of ``languages`` exactly."""
    codes = list(languages)
    if not codes:
        raise ValueError("languages must not be empty")
    return posts.filter(F.col("lang").isin(codes))


def lookback(posts: DataFrame, interval: str | None = "Last 24h",
             as_of: dt.date | str | None = None) -> DataFrame:
    """Keep posts of the calendar days of a lookback, as_of included.

    The bounds are literals, so a day-partitioned archive reads only those
    folders and a plain Parquet table skips row groups outside them.
    """
    first, last = lookback_range(interval, as_of)
    return posts.filter(F.col("day").between(F.lit(first), F.lit(last)))


def match_any(posts: DataFrame, keywords: str | Iterable[str], regex: bool = False,
              column: str = "text") -> DataFrame:
    """Keep rows whose text contains any keyword bounded by white space or the text's edges.

    With ``regex`` the keywords are Java regular expressions; an invalid one is an error.
    """
    text = F.col(column)
    if regex:
        return posts.filter(reduce(or_, [text.rlike(p) for p in checked_patterns(posts.sparkSession, keywords)]))
    return posts.filter(any_keyword(text, keywords))


def match_keyword(posts: DataFrame, keyword: str, column: str = "text") -> DataFrame:
    """Keep rows whose text contains the literal keyword or phrase, bounded."""
    if not isinstance(keyword, str):
        raise ValueError("keyword must be a string")
    return match_any(posts, [keyword], regex=False, column=column)


def match_regex(posts: DataFrame, pattern: str, column: str = "text") -> DataFrame:
    """Keep rows whose text contains a match of a Java pattern, bounded."""
    if not isinstance(pattern, str):
        raise ValueError("pattern must be a string")
    return match_any(posts, [pattern], regex=True, column=column)


def select_text(posts: DataFrame) -> DataFrame:
    """Project the text column."""
    return posts.select("text")


def strip_emoji(posts: DataFrame) -> DataFrame:
    """Delete the four emoji blocks from ``text``; other columns unchanged."""
    return posts.withColumn("text", T.strip_emoji(F.col("text")))


def clean_for_counting(posts: DataFrame) -> DataFrame:
    """Delete the eight counting punctuation characters from ``text``."""
    return posts.withColumn("text", T.clean_for_counting(F.col("text")))


def clean_for_display(posts: DataFrame) -> DataFrame:
    """Delete the seven listing punctuation characters from ``text``; commas stay."""
    return posts.withColumn("text", T.clean_for_display(F.col("text")))


def without_replays(posts: DataFrame) -> DataFrame:
    """Each post once: of rows with the same ``post_id``, one stored row as it is.

    A replay without a posting time is filed under a later day, and some replays lost
    their emoji. So the earliest day wins, then the longest text, then the smallest text,
    language and time, nulls last.
    """
    last = lambda c: (F.col(c).isNull().alias(f"no_{c}"), F.col(c))
    order = F.struct("day", (-F.length("text")).alias("shorter"), "text", *last("lang"), *last("ts"))
    return posts.groupBy("post_id").agg(F.min(order).alias("_first")).select(
        "post_id", "_first.ts", "_first.day", "_first.lang", "_first.text")


def without_deleted(posts: DataFrame, deleted: DataFrame) -> DataFrame:
    """Posts whose ``post_id`` is not in ``deleted``; repeated rows stay repeated."""
    return posts.join(deleted, "post_id", "left_anti").select(posts.columns)
