"""One keyword search over the post archive and the statistics of its match set.

The match set is English posts of the lookback whose emoji-free text contains
the keyword bounded by white space. Language and day filters reach the Parquet
scan; matching and counting run as built-in expressions, and counts combine
partially before their one shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators import posts as P
from postlens.operators.ranking import rank_counts

Keywords = str | Iterable[str]


def english_posts(archive: DataFrame, interval: str | None, as_of: dt.date | str | None) -> DataFrame:
    """English posts of a lookback with emoji removed from their text."""
    kept = P.lookback(P.filter_language(archive, ["en"]), interval, as_of)
    return P.strip_emoji(kept)


def search_posts(archive: DataFrame, keyword: Keywords, interval: str | None = "Last 24h",
                 as_of: dt.date | str | None = None, regex: bool = False) -> DataFrame:
    """Posts matching the keyword, or any of several, in the lookback ending at ``as_of``."""
    matched = P.match_any(english_posts(archive, interval, as_of), keyword, regex)
    return matched.select("post_id", "ts", "day", "text")


def match_listing(matches: DataFrame) -> DataFrame:
    """The listing of a match set: text without brackets, braces, backslashes and quotes."""
    return matches.select("post_id", "day", T.clean_for_display(F.col("text")).alias("text"))


def match_count(matches: DataFrame) -> DataFrame:
    """One row: the number of matched rows."""
    return matches.agg(F.count(F.lit(1)).alias("matches"))


def retweet_count(matches: DataFrame) -> DataFrame:
    """One row: how many counting tokens equal ``RT`` exactly; 0 when none."""
    per_row = F.size(F.filter(T.counting_tokens(F.col("text")), lambda t: t == F.lit("RT")))
    return matches.agg(F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("retweets"))


def marker_counts(matches: DataFrame, marker: str) -> DataFrame:
    """Occurrences of each counting token containing ``marker``."""
    kept = F.filter(T.counting_tokens(F.col("text")), lambda t: t.contains(marker))
    tokens = matches.select(F.explode(kept).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def mention_counts(matches: DataFrame) -> DataFrame:
    """Every token containing ``@``, ranked by occurrences then token."""
    return rank_counts(marker_counts(matches, "@"))


def hashtag_counts(matches: DataFrame) -> DataFrame:
    """Every token containing ``#``, ranked by occurrences then token."""
    return rank_counts(marker_counts(matches, "#"))


def top_counts(counts: DataFrame, k: int) -> DataFrame:
    """Ranks 1 to ``k`` of a count table; the cut goes through ties.

    The limit is taken as a distributed top-k, so only ``k`` rows per task
    reach the final step, where they are numbered.
    """
    top = counts.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(k)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "token", "occurrences")


def top_mentions(matches: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent mention tokens."""
    return top_counts(marker_counts(matches, "@"), k)


def top_hashtags(matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtag tokens."""
    return top_counts(marker_counts(matches, "#"), k)
