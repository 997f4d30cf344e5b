"""Batched searches (requests, watched topics, lookback labels) against one search at a time.

The batched jobs match many searches in one join. Each test rebuilds the same
answer the slow way, one plain bounded-pattern filter per search, and compares
the multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.functions.dates import lookback_range
from postlens.functions.match import keyword_pattern, only_whole_words
from postlens.operators.multisearch import match_terms
from postlens.operators.posts import match_regex
from postlens.plans import report
from postlens.plans.requests import keyword_matches, request_reports, validate_requests
from postlens.sources.tables import read_table

from .compare import spark_rows
from .conftest import data_dir

SCALES = ["odd", "sf0.001"]


def english(spark, folder):
    return jobs._english(read_table(spark, folder, "post_archive"))


def one_search(posts, terms, first, last):
    """Posts of the days matching any (term, is_regex) pair, by one rlike per term."""
    cond = reduce(lambda a, b: a | b, [F.col("text").rlike(keyword_pattern([t], r)) for t, r in terms])
    return posts.filter(F.col("day").between(F.lit(first), F.lit(last)) & cond)


def requests_of(folder):
    return pq.read_table(f"{folder}/search_requests.parquet").to_pylist()


def status(req):
    if req["keyword"] is None or req["keyword"] == "":
        return "empty"
    if req["is_regex"]:
        try:
            # The test patterns use syntax on which Python and Java agree.
            re.compile(req["keyword"])
        except re.error:
            return "invalid_pattern"
    return "ok"


def request_days(req):
    as_of = req["requested_at"].astimezone(dt.timezone.utc).date()
    return lookback_range(req["interval_label"], as_of)


@pytest.mark.parametrize("scale", SCALES)
def test_validate_requests(spark, scale):
    folder = data_dir(scale)
    want = {r["request_id"]: status(r) for r in requests_of(folder)}
    got = {r["request_id"]: r["status"] for r in jobs.validate_requests(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_request_match_counts(spark, scale):
    folder = data_dir(scale)
    posts = english(spark, folder).persist()
    want = {}
    for r in requests_of(folder):
        if status(r) != "ok":
            want[r["request_id"]] = None
            continue
        want[r["request_id"]] = one_search(posts, [(r["keyword"], r["is_regex"])], *request_days(r)).count()
    got = {r["request_id"]: r["matches"] for r in jobs.request_match_counts(spark, folder).collect()}
    posts.unpersist()
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_request_reports(spark, scale):
    folder = data_dir(scale)
    posts = english(spark, folder)
    runnable = [r for r in requests_of(folder) if status(r) == "ok"]
    parts = [one_search(posts, [(r["keyword"], r["is_regex"])], *request_days(r))
             .select(F.lit(r["request_id"]).alias("request_id"), "text") for r in runnable]
    matches = reduce(lambda a, b: a.unionByName(b), parts)
    ids = spark.createDataFrame([(r["request_id"],) for r in runnable], "request_id bigint")
    _, want = spark_rows(report.report_sections(matches, ids, ["request_id"]))
    cols, got = spark_rows(jobs.request_reports(spark, folder))
    assert cols == ["request_id", "section", "rank", "token", "occurrences"]
    assert got == want


def topics_of(folder):
    topics = {}
    for r in pq.read_table(f"{folder}/topic_terms.parquet").to_pylist():
        topics.setdefault(r["topic"], []).append((r["term"], r["is_regex"]))
    return topics


@pytest.mark.parametrize("scale", SCALES)
def test_daily_topic_volume(spark, scale):
    folder = data_dir(scale)
    posts = english(spark, folder)
    far = (dt.date(1000, 1, 1), dt.date(9999, 12, 31))
    parts = [one_search(posts, terms, *far).select(F.lit(topic).alias("topic"), "day")
             for topic, terms in topics_of(folder).items()]
    want_df = reduce(lambda a, b: a.unionByName(b), parts).groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("posts"))
    _, want = spark_rows(want_df)
    cols, got = spark_rows(jobs.daily_topic_volume(spark, folder))
    assert cols == ["topic", "day", "posts"]
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_watchlist_report(spark, scale):
    folder = data_dir(scale)
    posts = english(spark, folder)
    first, last = lookback_range(jobs.DEMO_INTERVAL, jobs.DEMO_AS_OF)
    topics = topics_of(folder)
    parts = [one_search(posts, terms, first, last).select(F.lit(topic).alias("topic"), "text")
             for topic, terms in topics.items()]
    matches = reduce(lambda a, b: a.unionByName(b), parts)
    names = spark.createDataFrame([(t,) for t in topics], "topic string")
    _, want = spark_rows(report.report_sections(matches, names, ["topic"]))
    cols, got = spark_rows(jobs.watchlist_report(spark, folder))
    assert cols == ["topic", "section", "rank", "token", "occurrences"]
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_interval_reports(spark, scale):
    folder = data_dir(scale)
    archive = read_table(spark, folder, "post_archive")
    want = None
    for label in ("Last 24h", "Last 3 days", "Last week"):
        one = report.topic_report(archive, jobs.DEMO_KEYWORD, label, jobs.DEMO_AS_OF).sections
        one = one.select(F.lit(label).alias("interval_label"), "*")
        want = one if want is None else want.unionByName(one)
    _, want_rows = spark_rows(want)
    cols, got = spark_rows(jobs.interval_reports(spark, folder))
    assert cols == ["interval_label", "section", "rank", "token", "occurrences"]
    assert got == want_rows


@pytest.mark.parametrize("scale", SCALES)
def test_legacy_search_equals_search_over_migrated_rows(spark, scale):
    folder = data_dir(scale)
    migrated = jobs.migrate_envelope_archive(spark, folder)
    first, last = lookback_range(jobs.DEMO_INTERVAL, jobs.DEMO_AS_OF)
    want_df = one_search(migrated, [(jobs.DEMO_KEYWORD, False)], first, last)
    _, want = spark_rows(want_df.select("object_key", "row_index", "day", "text"))
    _, got = spark_rows(jobs.legacy_search_posts(spark, folder))
    assert got == want
    _, want_report = spark_rows(report.report_sections(want_df, spark.range(1).select()))
    _, got_report = spark_rows(jobs.legacy_topic_report(spark, folder))
    assert got_report == want_report


def test_each_distinct_keyword_is_matched_once(spark):
    posts = spark.createDataFrame([(dt.date(2024, 1, 1), "orbit harbor lights"), (dt.date(2024, 1, 1), "ember orbit"),
                                   (dt.date(2024, 1, 2), "ember orbit")], "day date, text string")
    terms = [("orbit", False), ("harbor lights", False), ("emb[e3]r", True), ("lights harbor", False)]
    once = spark.createDataFrame([(*t, dt.date(2024, 1, 1)) for t in terms], "term string, is_regex boolean, day date")
    _, want = spark_rows(match_terms(posts, once))
    _, got = spark_rows(match_terms(posts, once.unionByName(once).unionByName(once)))
    assert got == want and sum(want.values()) == 4


@pytest.mark.parametrize("pattern, found", [("\\Qorbit", 1), ("(?x)orbit #note", 1), ("orbit|ember", 1), ("a)|(?:b", None), ("(x", None)])
def test_a_pattern_is_judged_by_itself(spark, pattern, found):
    posts = spark.createDataFrame([(dt.date(2024, 1, 1), "an orbit b"), (dt.date(2024, 1, 1), "orbital")], "day date, text string")
    requests = spark.createDataFrame([(1, pattern, True)], "request_id bigint, keyword string, is_regex boolean")
    assert validate_requests(requests).first()["status"] == ("ok" if found else "invalid_pattern")
    if found is None:
        with pytest.raises(ValueError):
            match_regex(posts, pattern)
    else:
        assert match_regex(posts, pattern).count() == found


@pytest.mark.parametrize("pattern", ["orbit|ember", "or.it", "orbit?x", "orbit ?x", "or[b|m]it", "xy|or", "orbit$", "orbit |a", "x|", "c\\+\\+", "(?i)ORBIT", "^ember", "or?.*t", "o+", "em.er orbit"])
def test_batched_patterns_find_what_single_searches_find(spark, pattern):
    """Whatever a pattern starts with, it meets each post once and misses none."""
    texts = ["orbit ember", "an or it b", "orbix", "orbi", "orbitx", "orbit x", "ormit", "xy or", "\torbit  a", "c++", "Orbit", "ooo", "ember\norbit", "x  y", ""]
    posts = spark.createDataFrame([(dt.date(2024, 1, 1), t) for t in texts], "day date, text string")
    terms = spark.createDataFrame([(pattern, True, dt.date(2024, 1, 1))], "term string, is_regex boolean, day date")
    want = sorted(r["text"] for r in match_regex(posts, pattern).collect())
    assert sorted(r["text"] for r in match_terms(posts, terms).collect()) == want


def test_patterns_that_only_list_words_need_no_pattern_search(spark):
    listed = ["orbit", "orbit|ember", "#a|it's"]
    others = ["or.it", "orbit |a", "x|", "|x", "c\\+\\+", "(a|b)", "orbit\n", ""]
    terms = spark.createDataFrame([(p,) for p in listed + others], "term string")
    assert [r["term"] for r in terms.where(only_whole_words(F.col("term"))).collect()] == listed


def test_a_batch_splits_each_post_once(spark):
    """Report items are made before posts meet keywords, so the matches bring them along."""
    day = dt.date(2024, 1, 5)
    posts = spark.createDataFrame([(day, "orbit #a @b RT")], "day date, text string")
    asked = spark.createDataFrame([(w, False, day, day) for w in ("orbit", "#a")], "term string, is_regex boolean, first_day date, last_day date")
    found = keyword_matches(report.with_items(posts), asked, ["items"])
    assert found.columns == ["term", "is_regex", "day", "items"]
    assert sorted((r["term"], len(r["items"])) for r in found.collect()) == [("#a", 4), ("orbit", 4)]


def test_requests_for_the_same_search_get_the_same_report(spark):
    day = dt.date(2024, 1, 5)
    posts = spark.createDataFrame([(day, "orbit #a @b RT"), (day, "orbit #a"), (day, "ember")], "day date, text string")
    at = dt.datetime(2024, 1, 5, 12)
    asked = spark.createDataFrame([(1, at, "orbit", "Last 24h", False), (2, at, "orbit", "Last 24h", False), (3, at, "none", None, False)],
                                  "request_id bigint, requested_at timestamp, keyword string, interval_label string, is_regex boolean")
    reports = {i: sorted(tuple(r)[1:] for r in rows) for i, rows in
               ((i, request_reports(posts, asked).where(F.col("request_id") == i).collect()) for i in (1, 2, 3))}
    assert reports[1] == reports[2] == [("hashtags", 1, "#a", 2), ("matches", 1, None, 2), ("mentions", 1, "@b", 1), ("retweets", 1, "RT", 1)]
    assert reports[3] == [("matches", 1, None, 0), ("retweets", 1, "RT", 0)]
