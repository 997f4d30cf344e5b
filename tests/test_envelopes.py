"""Exact envelope text, archive round trips and requests over the older archive.

Envelopes are compact JSON: no spaces, non-ASCII characters as they are, and
only the quote, the backslash and control characters escaped.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.plans import report

from .compare import rows_of, spark_rows
from .conftest import data_dir
from .test_batches import one_search, request_days, requests_of, status
from .test_messages import decode_envelope, parse, strip_emoji, table

SCALES = ["odd", "sf0.001"]
_SHORT = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def envelope(text):
    body = "".join(_SHORT.get(c) or (f"\\u{ord(c):04X}" if ord(c) < 0x20 else c) for c in text)
    return '[{"tweet":"' + body + '"}]'


def test_envelope_escapes():
    # Made-up text with a quote, a backslash, a tab, a newline and a control character.
    assert envelope('a"b\\c\td\ne\x01é') == '[{"tweet":"a\\"b\\\\c\\td\\ne\\u0001é"}]'


@pytest.mark.parametrize("scale", SCALES)
def test_to_envelope(spark, scale):
    folder = data_dir(scale)
    want = rows_of((r["post_id"], r["day"], envelope(r["text"])) for r in table(folder, "post_archive"))
    cols, got = spark_rows(jobs.to_envelope(spark, folder))
    assert cols == ["post_id", "day", "envelope"]
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_legacy_ingest(spark, scale):
    folder = data_dir(scale)
    want = []
    for r in table(folder, "status_stream"):
        _, _, lang, text = parse(r["value"])
        if text is None or lang != "en":
            continue
        day = r["arrived_at"].astimezone(dt.timezone.utc).date()
        want.append((day, envelope(strip_emoji(text))))
    _, got = spark_rows(jobs.legacy_ingest(spark, folder))
    assert got == rows_of(want)


@pytest.mark.parametrize("scale", SCALES)
def test_archive_round_trip(spark, scale):
    folder = data_dir(scale)
    want = rows_of((r["post_id"], r["ts"], r["day"], r["lang"], r["text"]) for r in table(folder, "post_archive"))
    for name in ("write_archive", "scan_archive"):
        cols, got = spark_rows(getattr(jobs, name)(spark, folder))
        assert cols == ["post_id", "ts", "day", "lang", "text"]
        assert got == want, name


def test_read_status_stream(spark):
    folder = data_dir("odd")
    want = rows_of((r["msg_seq"], r["arrived_at"], r["author"], r["value"]) for r in table(folder, "status_stream"))
    _, got = spark_rows(jobs.read_status_stream(spark, folder))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_legacy_request_reports(spark, scale):
    folder = data_dir(scale)
    migrated = jobs.migrate_envelope_archive(spark, folder)
    runnable = [r for r in requests_of(folder) if status(r) == "ok"]
    parts = [one_search(migrated, [(r["keyword"], r["is_regex"])], *request_days(r))
             .select(F.lit(r["request_id"]).alias("request_id"), "text") for r in runnable]
    matches = reduce(lambda a, b: a.unionByName(b), parts)
    ids = spark.createDataFrame([(r["request_id"],) for r in runnable], "request_id bigint")
    _, want = spark_rows(report.report_sections(matches, ids, ["request_id"]))
    cols, got = spark_rows(jobs.legacy_request_reports(spark, folder))
    assert cols == ["request_id", "section", "rank", "token", "occurrences"]
    assert got == want


def key_day(key):
    head = key[:11]
    if len(head) < 11 or head[4] != "/" or head[7] != "/" or head[10] != "/":
        return None
    try:
        return dt.date(int(head[0:4]), int(head[5:7]), int(head[8:10]))
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_migrate_envelope_archive(spark, scale):
    folder = data_dir(scale)
    want = []
    for r in table(folder, "envelope_archive"):
        text = decode_envelope(r["text"])
        if text is not None:
            want.append((r["object_key"], r["row_index"], key_day(r["object_key"]), text))
    cols, got = spark_rows(jobs.migrate_envelope_archive(spark, folder))
    assert cols == ["object_key", "row_index", "day", "text"]
    assert got == rows_of(want)
