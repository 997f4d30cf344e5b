"""Archive repair, feed audit and watch-list suggestions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from postlens import jobs
from postlens.operators import messages as M
from postlens.operators import posts as P
from postlens.plans import influence
from postlens.sources import archive as A
from postlens.sources.tables import read_table

from .compare import duckdb_rows, spark_rows
from .conftest import data_dir

POSTS = "post_id bigint, ts timestamp, day date, lang string, text string"
DAY = dt.date(2024, 1, 30)
NOON = dt.datetime(2024, 1, 30, 12)


def messages(spark, values):
    rows = [(i, NOON, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_seq bigint, arrived_at timestamp, author string, value string")


def test_one_row_of_each_post_stays(spark):
    later = DAY + dt.timedelta(days=1)
    rows = [(1, None, later, "en", "longer text"), (1, NOON, DAY, "en", "cut"), (1, NOON, DAY, "en", "cut \U0001F600"),
            (2, None, DAY, None, "b"), (2, NOON, DAY, "fr", "b"), (2, None, DAY, "fr", "b"), (3, None, DAY, "en", "b"), (4, None, DAY, "en", "")]
    once = P.without_replays(spark.createDataFrame(rows, POSTS))
    assert sorted(map(tuple, once.collect())) == [rows[2], rows[4], rows[6], rows[7]]
    assert sorted(map(tuple, P.without_replays(once).collect())) == sorted(map(tuple, once.collect()))


def test_deleted_posts_leave_with_all_copies(spark):
    raw = messages(spark, ['{"delete":{"status":{"id":9007199254740993}}} tail', '{"delete":{"status":{"id":"2"}}}', '{"delete":{"status":{"id":3',
                           '{"delete":{"status":{"id":4.5}}}', '{"text":"x","id":5}', "[]", "null", '{"delete":{"status":{"id":77}}}'])
    assert sorted(r[0] for r in M.deleted_post_ids(raw).collect()) == [77, 9007199254740993]
    rows = [(9007199254740993, None, DAY, "en", "a"), (9007199254740993, None, DAY, None, "b"), (2, None, DAY, "en", "c"), (2, None, DAY, "en", "c"), (None, None, DAY, "en", "d")]
    kept = P.without_deleted(spark.createDataFrame(rows, POSTS), M.deleted_post_ids(raw))
    assert sorted(r["text"] for r in kept.collect()) == ["c", "c", "d"]


def test_every_message_has_one_outcome(spark):
    cases = [('{"text":"a","lang":"en"} junk', "kept"), (' \n{"text":"a","lang":"en"}', "kept"), ('{"text":"a"}', "other_language"),
             ('{"text":"a","lang":"EN"}', "other_language"), ('{"text":null,"delete":{"a":1}}', "deletion"), ('{"limit":{},"delete":1}', "limit"),
             ('{"text":"a","delete":{}}', "other_language"), ("{}", "no_text"), ('{"text":5}', "no_text"), ('{"text":"a"', "unparsable"),
             ("[]", "unparsable"), ('[{"text":"a"}]', "unparsable"), ("null", "unparsable"), ("", "unparsable"), ("word", "unparsable"),
             ("{'text':'a'}", "unparsable"), ('{"a":NaN}', "unparsable")]
    got = {r["msg_seq"]: r["outcome"] for r in M.with_outcome(messages(spark, [v for v, _ in cases])).collect()}
    assert [got[i] for i in range(len(cases))] == [o for _, o in cases]


def test_repeated_keys_are_read(spark):
    # Made-up messages; where a key repeats, its last value counts.
    cases = [('{"delete":{"a":1,"a":2,"status":{"id":5}}}', "deletion"), ('{"delete":{"status":{"id":1,"id":6}}} x', "deletion"),
             ('{"limit":{"track":1,"track":2}}', "limit"), ('{"delete":"{\\"status\\":{\\"id\\":7}}"}', "no_text"),
             ('{"delete":5,"limit":{}}', "limit"), ('{"delete":{"status":5}}', "deletion"), ('{"delete":{"status":{"id":"8"}}}', "deletion")]
    got = {r["value"]: r["outcome"] for r in M.with_outcome(messages(spark, [v for v, _ in cases])).collect()}
    assert got == dict(cases)
    assert {r[0] for r in M.deleted_post_ids(messages(spark, [v for v, _ in cases])).collect()} == {5, 6}


def test_envelopes_with_repeated_keys(spark):
    cases = [('[{"tweet":"a","tweet":"b"}]', "b"), ('{"tweet":"a","tweet":"b"}', "b"), ('[{"x":{"a":1,"a":2},"tweet":"a"}]', "a"),
             ('[{"tweet":"a","tweet":7}]', None), ('[{"tweet":"a","tweet":"b"}] x', None), ('[{"tweet":"a","tweet":"b"}],{"tweet":"c"}', None),
             ('[{"a":1,"a":2},{"tweet":"a"}]', None), ('[{"tweet":"a","tweet":"b"}', None), ('"[{\\"tweet\\":\\"a\\"}]"', None), (None, None)]
    rows = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, text string")
    assert [r["text"] for r in M.from_envelope(rows).orderBy("i").collect()] == [text for _, text in cases]


def test_audit_accounts_for_all_messages(spark):
    folder = data_dir("sf0.01")
    audit = jobs.feed_audit(spark, folder).groupBy("outcome").sum("messages").collect()
    counts = {r[0]: r[1] for r in audit}
    assert sum(counts.values()) == read_table(spark, folder, "status_stream").count()
    assert counts["kept"] == jobs.ingest_backfill(spark, folder).count()


def test_batch_archives_hold_few_files(spark, scratch_dir):
    posts = read_table(spark, data_dir("sf0.01"), "post_archive").repartition(16)
    A.write_archive(posts, scratch_dir)
    days = [d for d in os.listdir(scratch_dir) if d.startswith("day=")]
    assert all(len([f for f in os.listdir(f"{scratch_dir}/{d}") if f.endswith(".parquet")]) <= 2 for d in days)


def test_empty_and_missing_archives(spark, scratch_dir):
    assert A.scan_archive(spark, scratch_dir).collect() == []
    try:
        A.scan_archive(spark, f"{scratch_dir}/none")
    except FileNotFoundError:
        return
    raise AssertionError("a missing archive must be an error")


def test_heavy_authors_match_sql(spark):
    sql = """SELECT author, count(*) AS messages, count(*) / (SELECT count(author) FROM status_stream)::DOUBLE AS share
             FROM status_stream WHERE author IS NOT NULL GROUP BY author HAVING share > 0.05"""
    for scale in ("odd", "sf0.01"):
        assert spark_rows(jobs.heavy_authors(spark, data_dir(scale))) == duckdb_rows(data_dir(scale), sql)


def test_scores_solve_the_rank_equation(spark):
    links = {("a", "b"): 2, ("a", "c"): 1, ("b", "a"): 1, ("c", "c"): 1, ("d", "e"): 5}
    names = sorted({n for pair in links for n in pair})
    step = np.zeros((5, 5))
    for (source, target), n in links.items():
        step[names.index(target), names.index(source)] = n / sum(m for (s, _), m in links.items() if s == source)
    step[:, names.index("e")] = 1 / 5  # no links of its own
    want = np.linalg.solve(np.eye(5) - 0.85 * step, np.full(5, 0.15 / 5))
    df = spark.createDataFrame([(s, t, n) for (s, t), n in links.items()], "source string, target string, links bigint")
    got = {r["account"]: r for r in influence.influential_accounts(df).collect()}
    assert [got[n]["score"] for n in names] == pytest.approx(want.tolist(), rel=1e-3)
    assert [got[n]["retweets"] for n in names] == [1, 2, 2, 0, 5]
    assert influence.influential_accounts(df.limit(0)).collect() == []
