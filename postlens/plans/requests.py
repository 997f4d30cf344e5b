"""Batches of submitted search requests, answered together in one plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import lookback_offset, utc_date
from postlens.functions.match import is_valid_pattern
from postlens.operators.multisearch import match_terms
from postlens.plans.report import count_items, ranked_sections, with_items
from postlens.session import checkpoint_root

OK = "ok"
EMPTY = "empty"
INVALID_PATTERN = "invalid_pattern"


def request_status() -> Column:
    """``empty``, ``invalid_pattern`` or ``ok`` for a request row.

    Patterns are compiled on the executors with Java's regex engine, the same
    engine that later runs them.
    """
    keyword = F.col("keyword")
    valid = is_valid_pattern(keyword)
    return (F.when(keyword.isNull() | (F.length(keyword) == 0), F.lit(EMPTY))
            .when(F.col("is_regex") & ~valid, F.lit(INVALID_PATTERN))
            .otherwise(F.lit(OK)))


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id`` and ``status``: ``empty``, ``invalid_pattern`` or ``ok``."""
    return requests.select("request_id", request_status().alias("status"))


def _days() -> tuple[Column, Column]:
    last = utc_date(F.col("requested_at"))
    return F.date_sub(last, lookback_offset(F.col("interval_label"))), last


def resolve_lookback(requests: DataFrame) -> DataFrame:
    """The first and last calendar day each request searches, both included."""
    first, last = _days()
    return requests.select("request_id", first.alias("first_day"), last.alias("last_day"))


def runnable_requests(requests: DataFrame) -> DataFrame:
    """Requests that can run, as search terms with their days.

    Status and days are columns of the same row, so this is one pass over the
    requests; those that cannot run are reported by ``validate_requests``.
    """
    first, last = _days()
    return requests.filter(request_status() == F.lit(OK)).select(
        "request_id", F.col("keyword").alias("term"), F.col("is_regex"),
        first.alias("first_day"), last.alias("last_day"))


def keyword_matches(posts: DataFrame, runnable: DataFrame, post_columns: Sequence[str] = ()) -> DataFrame:
    """The posts that each distinct keyword matches, on the days that some request searches for it."""
    asked = runnable.select("term", "is_regex", F.explode(F.sequence("first_day", "last_day")).alias("day")).distinct()
    return match_terms(posts.select("day", "text", *post_columns), asked, post_columns)


def for_each_request(counts: DataFrame, runnable: DataFrame) -> DataFrame:
    """Counts per keyword and day, given to each request for the days of its lookback."""
    asked = runnable.withColumn("day", F.explode(F.sequence("first_day", "last_day"))).drop("first_day", "last_day")
    return asked.join(counts, ["term", "is_regex", "day"])


def request_reports(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """The topic report of every runnable request, with ``request_id``.

    ``posts`` are English, emoji-free posts (any days); each request reads the days of
    its own lookback. Tokens are counted once per keyword and day and ranked once per
    keyword and lookback; requests that repeat a search share its report. Counts and
    reports grow with the posts, so they are never broadcast. A post is split into tokens
    once, not for each keyword that it matches.
    """
    runnable = runnable_requests(requests)
    search = ["term", "is_regex", "first_day", "last_day"]
    searches = runnable.select(search).distinct()
    checkpoint_root(posts.sparkSession)
    counts = count_items(keyword_matches(with_items(posts), runnable, ["items"]), ["term", "is_regex", "day"]).checkpoint()
    asked = searches.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    reports = ranked_sections(asked.join(counts.hint("merge"), ["term", "is_regex", "day"]), searches, search)
    return runnable.join(reports.hint("merge"), search).select("request_id", "section", "rank", "token", "occurrences")


def request_match_counts(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """Match count per request; null for requests that cannot run."""
    runnable = runnable_requests(requests)
    daily = keyword_matches(posts, runnable).groupBy("term", "is_regex", "day").agg(F.count(F.lit(1)).alias("n"))
    counts = for_each_request(daily, runnable).groupBy("request_id").agg(F.sum("n").alias("n"))
    joined = validate_requests(requests).join(counts, "request_id", "left")
    matches = F.when(F.col("status") == F.lit(OK), F.coalesce(F.col("n"), F.lit(0))).cast("bigint")
    return joined.select("request_id", matches.alias("matches"))
