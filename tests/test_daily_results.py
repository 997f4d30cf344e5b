"""Results kept per day against answers computed from all posts at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.functions.dates import INTERVAL_LABELS, lookback_days
from postlens.plans import leaders, search, search_index
from postlens.sources.daily import read_days
from postlens.sources.tables import read_table

from .compare import spark_rows
from .conftest import data_dir

AS_OF = "2024-01-30"


def english(spark, scale):
    return jobs._english(read_table(spark, data_dir(scale), "post_archive"))


def covered(day, days):
    """Labels and last days of the lookbacks that hold a day."""
    for label in INTERVAL_LABELS:
        for k in range(lookback_days(label)):
            if day + dt.timedelta(days=k) in days:
                yield day + dt.timedelta(days=k), label


def test_index_lists_every_sequence(spark):
    posts = english(spark, "odd").select("day", "text", "post_id").collect()
    got = [tuple(r) for r in jobs.archive_search_index(spark, data_dir("odd")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(day, text[i:i + 3], post) for day, text, post in posts for i in range(len(text) - 2)}


@pytest.mark.parametrize("keyword,regex", [
    ("orbit", False), ("c++", False), ("#", False), ("quartz drive", False), ("emb[e3]r|quartz drive", True), ("or?bit", True),
    (r"\w+\.example", True), ("(?i)ORBIT", True), ("lu(m|n)en?|orbit", True), (r"\Qc++\E", True), ("orbit{1,2}", True)])
def test_indexed_search_finds_the_same_posts(spark, scratch_dir, keyword, regex):
    posts = english(spark, "sf0.01")
    search_index.store_index_days(posts.where(F.col("day").between("2024-01-24", AS_OF)), scratch_dir)
    index = read_days(spark, scratch_dir, search_index.INDEX)
    _, got = spark_rows(search_index.indexed_search(posts, index, keyword, "Last week", AS_OF, regex))
    _, want = spark_rows(search.search_posts(read_table(spark, data_dir("sf0.01"), "post_archive"), keyword, "Last week", AS_OF, regex))
    assert got == want


def test_patterns_are_tried_on_few_posts(spark):
    posts = spark.createDataFrame([(i, dt.date(2024, 1, 1), text) for i, text in enumerate(["an orbit", "orbits", "orb bit", "x"] * 50)], "post_id long, day date, text string")
    index = posts.select("day", "post_id", F.explode(search_index.character_sequences(F.col("text"))).alias("sequence"))
    assert search_index.possible_posts(index, search_index.literal_parts("orbit|never seen")).count() == 100
    assert search_index.possible_posts(index, search_index.literal_parts("or?b.*bits+")).count() == 50
    assert search_index.possible_posts(index, search_index.literal_parts("x|orbit")) is None


@pytest.mark.parametrize("pattern,texts", [
    ("abc+d?ef(gh)ijk", [["abc", "ijk"]]), ("ab.cde|fgh", [["cde"], ["fgh"]]), (r"a\.b\-c\d+", [["a.b-c"]]), ("[abc]def{0,3}", [[]]),
    ("(?i)abc", [[]]), (r"\Qa.b\E", [[]]), ("abcd*", [["abc"]]), ("abc{2}", [[]]), ("[^]a]bcd", [["bcd"]]), ("[a[bcd]]efg", [[]])])
def test_literal_parts(pattern, texts):
    assert search_index.literal_parts(pattern) == texts


def test_rare_hashtags_leave_a_day(spark, scratch_dir):
    # 30,000 different tags and one that fills a tenth of the day.
    posts = spark.range(30_000).select(F.lit(dt.date(2024, 1, 1)).alias("day"), F.concat(
        F.concat(F.lit("#"), F.col("id")), F.when(F.col("id") % 9 == 0, " #often").otherwise("")).alias("text"))
    leaders.store_hashtag_days(posts, scratch_dir)
    assert read_days(spark, scratch_dir, "day date, token string, occurrences long").count() == 2
    assert {tuple(r)[2:] for r in leaders.hashtag_leaders(spark, scratch_dir).collect()} == {("#often", 3334.0)}


def test_reach_of_many_authors(spark, scratch_dir):
    terms = spark.createDataFrame([(1, "tea", "tea", False)], "term_id long, topic string, term string, is_regex boolean")
    posts = spark.range(400_000).select((F.col("id") % 100_000).cast("string").alias("author"), F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 3).cast("int")).alias("day"), F.lit("tea").alias("text"))
    leaders.store_reach_days(posts, terms, scratch_dir)
    week = leaders.topic_reach(spark, scratch_dir).where("interval_label = 'Last week' and last_day = '2024-01-03'").first()
    assert abs(week["authors"] - 100_000) < 3000
