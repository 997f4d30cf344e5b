"""Topic reports: match count, retweet count, ranked mentions and hashtags.

All sections come from one aggregation. Each matched row contributes one
``matches`` item plus one item per counting token that is ``RT``, contains
``@`` or contains ``#``; a token with both markers counts in both sections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators.ranking import by_count_then_token, rank_within
from postlens.plans import search as S

MENTION_LIMIT = 20
HASHTAG_CHART_LIMIT = 10


def _items(tokens):
    def tagged(section, keep):
        return F.transform(F.filter(tokens, keep), lambda t: F.struct(F.lit(section).alias("section"), t.alias("token")))

    head = F.array(F.struct(F.lit("matches").alias("section"), F.lit(None).cast("string").alias("token")))
    return F.concat(
        head,
        tagged("retweets", lambda t: t == F.lit("RT")),
        tagged("mentions", lambda t: t.contains("@")),
        tagged("hashtags", lambda t: t.contains("#")),
    )


def with_items(posts: DataFrame) -> DataFrame:
    """Add ``items``: what a post adds to each section of a report that it is part of."""
    tokens = posts.withColumn("_tokens", T.counting_tokens(F.col("text")))
    return tokens.withColumn("items", _items(F.col("_tokens"))).drop("_tokens")


def count_items(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Occurrences of each section's tokens in ``items`` per value of ``keys``: ``section, token, n``."""
    items = matches.select(*keys, F.explode("items").alias("i"))
    return (items.groupBy(*keys, F.col("i.section").alias("section"), F.col("i.token").alias("token"))
            .agg(F.count(F.lit(1)).alias("n")))


def ranked_sections(counts: DataFrame, searches: DataFrame, keys: Sequence[str] = (),
                    mention_limit: int = MENTION_LIMIT) -> DataFrame:
    """Report rows per search key from counted items: ``section, rank, token, occurrences``.

    ``searches`` holds one row per search to report on (its ``keys``), so a
    search without matches still gets ``matches`` 0 and ``retweets`` 0.
    """
    keys = list(keys)
    zero = F.array(
        F.struct(F.lit("matches").alias("section"), F.lit(None).cast("string").alias("token")),
        F.struct(F.lit("retweets").alias("section"), F.lit("RT").alias("token")),
    )
    zeros = searches.select(*keys, F.explode(zero).alias("i")).select(*keys, "i.*", F.lit(0).cast("bigint").alias("n"))
    counts = (counts.select(*keys, "section", "token", "n").unionByName(zeros)
              .groupBy(*keys, "section", "token").agg(F.sum("n").alias("occurrences")))
    # Only the first mentions are reported, so the others leave before everything is sorted.
    mentions = F.col("section") == F.lit("mentions")
    place = F.row_number().over(Window.partitionBy(*keys, "section").orderBy(*by_count_then_token()))
    first = counts.filter(mentions).withColumn("_place", place).filter(F.col("_place") <= mention_limit).drop("_place")
    ranked = rank_within(counts.filter(~mentions).unionByName(first), [*keys, "section"], by_count_then_token())
    return ranked.select(*keys, "section", "rank", "token", "occurrences")


def report_sections(matches: DataFrame, searches: DataFrame, keys: Sequence[str] = (),
                    mention_limit: int = MENTION_LIMIT) -> DataFrame:
    """Report rows of each search's match set; see ``ranked_sections``."""
    return ranked_sections(count_items(with_items(matches), list(keys)), searches, keys, mention_limit)


@dataclass
class TopicReport:
    """A search's report: the sections, the cleaned listing and the chart rows."""

    matches: DataFrame
    sections: DataFrame
    listing: DataFrame

    @property
    def hashtag_chart(self) -> DataFrame:
        return self.sections.filter((F.col("section") == "hashtags") & (F.col("rank") <= HASHTAG_CHART_LIMIT))

    @property
    def mention_chart(self) -> DataFrame:
        return self.sections.filter(F.col("section") == "mentions")

    def unpersist(self) -> None:
        self.matches.unpersist()


def topic_report_for(matches: DataFrame) -> TopicReport:
    """Build the report of a match set, computing the match set once for all parts."""
    matches = matches.persist()
    single = matches.sparkSession.range(1).select()
    sections = report_sections(matches, single)
    return TopicReport(matches=matches, sections=sections, listing=S.match_listing(matches))


def topic_report(archive: DataFrame, keyword: S.Keywords, interval: str | None = "Last 24h",
                 as_of: dt.date | str | None = None, regex: bool = False) -> TopicReport:
    """The topic report of one search over the archive."""
    return topic_report_for(S.search_posts(archive, keyword, interval, as_of, regex))
