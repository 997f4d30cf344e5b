"""Matching, cleaning and counting rules on small hand-made rows, plus plan checks.

All texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import inspect

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import messages as M
from postlens.operators import posts as P
from postlens.plans import report, search
from postlens.sources import archive as A
from postlens.sources.tables import read_table

from .conftest import data_dir

DAY = dt.date(2024, 1, 30)


def posts_of(spark, texts, day=DAY, lang="en"):
    rows = [(i, None, day, lang, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "post_id bigint, ts timestamp, day date, lang string, text string")


def matched(df, keyword, regex=False):
    return sorted(r["text"] for r in P.match_any(df, [keyword], regex).collect())


def test_keyword_is_bounded_and_case_sensitive(spark):
    # A no-break space and U+2028 are not ASCII white space, so they do not bound a word.
    texts = ["spark", "learn spark now", "Spark", "spark,", "#spark", "sparkle", "a\tspark\nb",
             "x spark", "spark\x0bvt", "nbsp\u00a0spark", "end spark\u2028"]
    got = matched(posts_of(spark, texts), "spark")
    assert got == sorted(["spark", "learn spark now", "a\tspark\nb", "x spark", "spark\x0bvt"])


def test_phrases_literals_and_patterns(spark):
    texts = ["harbor lights tonight", "harbor  lights", "c++ rocks", "cpp", "f(x) here", "ember", "emb3r", "embr"]
    df = posts_of(spark, texts)
    assert matched(df, "harbor lights") == ["harbor lights tonight"]
    assert matched(df, "c++") == ["c++ rocks"]
    assert matched(df, "f(x)") == ["f(x) here"]
    assert matched(df, "emb[e3]r", regex=True) == ["emb3r", "ember"]


def test_emoji_blocks_removed_others_kept(spark):
    text = "a\U0001F600b\U0001F30Dc\U0001F680d\U0001F1FA\U0001F1F8e\U0001F914f\u2764\u200d\ufe0fg"
    got = P.strip_emoji(posts_of(spark, [text])).first()["text"]
    assert got == "abcde\U0001F914f\u2764\u200d\ufe0fg"


def test_report_counts_markers_anywhere(spark):
    texts = ["orbit RT @ann: #a,#b C# me@x.example [RT] START RT: RT", "orbit @ann @ann #a"]
    r = report.topic_report(posts_of(spark, texts), "orbit", "Last 24h", DAY)
    rows = {(x["section"], x["token"]): x["occurrences"] for x in r.sections.collect()}
    r.unpersist()
    assert rows[("matches", None)] == 2
    assert rows[("retweets", "RT")] == 3
    assert rows[("mentions", "@ann:")] == 1 and rows[("mentions", "@ann")] == 2
    assert rows[("mentions", "me@x.example")] == 1
    assert rows[("hashtags", "#a#b")] == 1 and rows[("hashtags", "#a")] == 1
    assert rows[("hashtags", "C#")] == 1
    assert ("mentions", "START") not in rows


def test_report_of_no_matches_has_zero_counts(spark):
    r = report.topic_report(posts_of(spark, ["nothing here"]), "orbit", "Last 24h", DAY)
    rows = sorted((x["section"], x["occurrences"]) for x in r.sections.collect())
    r.unpersist()
    assert rows == [("matches", 0), ("retweets", 0)]


def test_ties_rank_by_code_point(spark):
    texts = ["orbit #b #a #B #\u00e9 #a #b"]
    r = report.topic_report(posts_of(spark, texts), "orbit", "Last 24h", DAY)
    tags = [(x["rank"], x["token"]) for x in r.sections.filter("section = 'hashtags'").orderBy("rank").collect()]
    r.unpersist()
    assert tags == [(1, "#a"), (2, "#b"), (3, "#B"), (4, "#\u00e9")]


@pytest.mark.parametrize("label,days", [("Last 24h", 1), ("Last 3 days", 3), ("Last week", 7),
                                        ("last week", 7), (None, 7), ("7", 7)])
def test_lookback_days(spark, label, days):
    rows = [(i, None, DAY - dt.timedelta(days=i), "en", "orbit") for i in range(10)]
    df = spark.createDataFrame(rows, "post_id bigint, ts timestamp, day date, lang string, text string")
    assert P.lookback(df, label, DAY).count() == days


def test_null_text_notice_and_junk_are_dropped(spark):
    # Made-up raw messages: a notice, a null text, a cut-off object, junk after an object.
    values = ['{"delete":{"status":{"text":"x"}}}', '{"text":null,"lang":"en"}', '{"text":"cut', "null",
              '{"text":"kept","lang":"en","timestamp_ms":"1706572800000"} trailing', '{"text":5,"lang":"en"}']
    rows = [(i, dt.datetime(2024, 1, 30, 12), "a", v) for i, v in enumerate(values)]
    raw = spark.createDataFrame(rows, "msg_seq bigint, arrived_at timestamp, author string, value string")
    got = [(r["text"], r["day"]) for r in M.ingest_posts(raw).collect()]
    assert got == [("kept", DAY)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30))
def test_envelope_round_trip_and_idempotent_cleaning(spark, texts):
    df = posts_of(spark, texts)
    back = M.from_envelope(M.to_envelope(df).withColumnRenamed("envelope", "text"))
    assert sorted(r["text"] for r in back.collect()) == sorted(texts)
    once = P.clean_for_counting(P.strip_emoji(df))
    twice = P.clean_for_counting(P.strip_emoji(once))
    assert sorted(r["text"] for r in once.collect()) == sorted(r["text"] for r in twice.collect())


def test_counts_do_not_depend_on_partitioning(spark):
    archive = read_table(spark, data_dir("odd"), "post_archive")
    one = search.mention_counts(search.search_posts(archive.coalesce(1), "orbit", "Last week", DAY))
    many = search.mention_counts(search.search_posts(archive.repartition(7), "orbit", "Last week", DAY))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_lookback_prunes_day_folders(spark, scratch_dir):
    A.write_archive(read_table(spark, data_dir("sf0.001"), "post_archive"), scratch_dir)
    week = search.search_posts(A.scan_archive(spark, scratch_dir), "orbit", "Last week", DAY)
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2024-01-24" in plan


@pytest.mark.parametrize("name", ["topic_report", "request_reports", "watchlist_report", "ingest_backfill",
                                  "legacy_topic_report", "daily_topic_volume", "hashtag_trend"])
def test_no_python_evaluation_in_plans(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert df.select(F.count(F.lit(1))).first()[0] >= 0


BATCH_JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                    if fn.__module__ == jobs.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters) == ["spark", "root"])


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_pair_no_rows_blindly(spark, name):
    # Pattern searches without days test each pattern on every post inside a
    # broadcast nested-loop join; only matching pairs leave it. A Cartesian
    # product would pair everything with everything and is never planned.
    df = getattr(jobs, name)(spark, data_dir("odd"))
    if df.isStreaming:
        return
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
