"""Message parsing and envelope decoding, checked against plain-Python versions.

The Python versions state the rules directly: parse the leading JSON value,
ignore what follows it, and take a field only when it has the expected JSON
type. They run over every row of the small tables, odd rows included.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
import pyarrow.parquet as pq
import pytest

from postlens import jobs
from postlens.operators import messages as M
from postlens.plans import report

from .compare import rows_of, spark_rows
from .conftest import data_dir

_INT64 = (-(2 ** 63), 2 ** 63 - 1)
_MILLIS = (-62135596800000, 253402300799999)
_EPOCH = dt.datetime(1970, 1, 1)
_DECODER = json.JSONDecoder()

EMOJI_BLOCKS = [(0x1F600, 0x1F64F), (0x1F300, 0x1F5FF), (0x1F680, 0x1F6FF), (0x1F1E0, 0x1F1FF)]


def leading_object(value):
    if value is None:
        return None
    try:
        obj, _ = _DECODER.raw_decode(value.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def integral(v):
    if isinstance(v, int) and not isinstance(v, bool) and _INT64[0] <= v <= _INT64[1]:
        return v
    return None


def string(v):
    return v if isinstance(v, str) else None


def epoch_millis(v):
    if isinstance(v, str):
        v = int(v) if v.isascii() and v.isdigit() else None
    v = integral(v) if v is not None else None
    if v is None or not _MILLIS[0] <= v <= _MILLIS[1]:
        return None
    return _EPOCH + dt.timedelta(milliseconds=v)


def parse(value):
    obj = leading_object(value) or {}
    return (integral(obj.get("id")), epoch_millis(obj.get("timestamp_ms")),
            string(obj.get("lang")), string(obj.get("text")))


def strip_emoji(text):
    return "".join(c for c in text if not any(lo <= ord(c) <= hi for lo, hi in EMOJI_BLOCKS))


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


SCALES = ["odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
def test_parse_statuses(spark, scale):
    folder = data_dir(scale)
    want = rows_of((r["msg_seq"], *parse(r["value"])) for r in table(folder, "status_stream"))
    cols, got = spark_rows(jobs.parse_statuses(spark, folder))
    assert cols == ["msg_seq", "post_id", "ts", "lang", "text"]
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_keep_posts(spark, scale):
    folder = data_dir(scale)
    parsed = [(r["msg_seq"], *parse(r["value"])) for r in table(folder, "status_stream")]
    want = rows_of(p for p in parsed if p[4] is not None)
    _, got = spark_rows(jobs.keep_posts(spark, folder))
    assert got == want


def ingested_rows(folder, keep=lambda row: True):
    out = []
    for r in table(folder, "status_stream"):
        if not keep(r):
            continue
        post_id, ts, lang, text = parse(r["value"])
        if text is None or lang != "en":
            continue
        day = ts.date() if ts is not None else r["arrived_at"].date()
        out.append((post_id, ts, day, lang, strip_emoji(text)))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_backfill(spark, scale):
    folder = data_dir(scale)
    cols, got = spark_rows(jobs.ingest_backfill(spark, folder))
    assert cols == ["post_id", "ts", "day", "lang", "text"]
    assert got == rows_of(ingested_rows(folder))


@pytest.mark.parametrize("scale", SCALES)
def test_raw_search_posts(spark, scale):
    folder = data_dir(scale)
    first, last = dt.date(2024, 1, 24), dt.date(2024, 1, 30)
    want = rows_of((post_id, ts, day, text) for post_id, ts, day, _, text in ingested_rows(folder)
                   if first <= day <= last and "orbit" in split_ascii(text))
    cols, got = spark_rows(jobs.raw_search_posts(spark, folder))
    assert cols == ["post_id", "ts", "day", "text"]
    assert got == want


def split_ascii(text):
    """Tokens separated by runs of space, tab, LF, VT, FF or CR."""
    for ws in "\t\n\x0b\x0c\r":
        text = text.replace(ws, " ")
    return [t for t in text.split(" ") if t]


def decode_envelope(stored):
    obj = whole_json(stored)
    if isinstance(obj, list):
        obj = obj[0] if obj else None
    if not isinstance(obj, dict):
        return None
    return string(obj.get("tweet"))


def whole_json(value):
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj


@pytest.mark.parametrize("scale", SCALES)
def test_from_envelope(spark, scale):
    folder = data_dir(scale)
    want = rows_of((r["object_key"], r["row_index"], decode_envelope(r["text"]))
                   for r in table(folder, "envelope_archive"))
    cols, got = spark_rows(jobs.from_envelope(spark, folder))
    assert cols == ["object_key", "row_index", "text"]
    assert got == want


def first_delivery_rows(folder):
    first = {}
    for r in table(folder, "status_stream"):
        key = (r["author"], r["value"])
        if key not in first or r["msg_seq"] < first[key]["msg_seq"]:
            first[key] = r
    return list(first.values())


@pytest.mark.parametrize("scale", SCALES)
def test_first_delivery_ingest(spark, scale):
    folder = data_dir(scale)
    want = []
    for r in first_delivery_rows(folder):
        post_id, ts, lang, text = parse(r["value"])
        if text is None or lang != "en":
            continue
        day = ts.date() if ts is not None else r["arrived_at"].date()
        want.append((post_id, ts, day, lang, strip_emoji(text)))
    cols, got = spark_rows(jobs.first_delivery_ingest(spark, folder))
    assert cols == ["post_id", "ts", "day", "lang", "text"]
    assert got == rows_of(want)
    assert sum(got.values()) <= len(ingested_rows(folder))


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_lag(spark, scale):
    folder = data_dir(scale)
    counts = {}
    for r in table(folder, "status_stream"):
        _, ts, lang, text = parse(r["value"])
        if text is None or lang != "en" or ts is None:
            continue
        arrived = r["arrived_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        key = (ts.date(), (arrived - ts) // dt.timedelta(hours=1))
        counts[key] = counts.get(key, 0) + 1
    cols, got = spark_rows(jobs.delivery_lag(spark, folder))
    assert cols == ["day", "lag_hours", "posts"]
    assert got == rows_of((d, h, n) for (d, h), n in counts.items())


@pytest.mark.parametrize("scale", SCALES)
def test_author_volume(spark, scale):
    folder = data_dir(scale)
    per_author = Counter((r["author"], r["arrived_at"].astimezone(dt.timezone.utc).date())
                         for r in table(folder, "status_stream") if r["author"] is not None)
    per_day = Counter()
    for (_, day), n in per_author.items():
        per_day[day] += n
    want = rows_of((a, d, n, per_day[d], n / per_day[d]) for (a, d), n in per_author.items())
    cols, got = spark_rows(jobs.author_volume(spark, folder))
    assert cols == ["author", "day", "messages", "day_messages", "share"]
    assert got == want


def heavy_names(rows, max_share):
    counts = Counter(r["author"] for r in rows if r["author"] is not None)
    total = sum(counts.values())
    return {a for a, n in counts.items() if n > max_share * total}


def test_heavy_authors_on_made_up_rows(spark):
    # Made-up feed: ann sends three of five authored messages; two notices have no author.
    when = dt.datetime(2024, 1, 1, 12)
    rows = [(i, when + dt.timedelta(days=i % 2), a, f'{{"text": "m{i}", "lang": "en"}}')
            for i, a in enumerate(["ann", "ann", "ann", "bob", "cy", None, None])]
    raw = spark.createDataFrame(rows, "msg_seq bigint, arrived_at timestamp, author string, value string")
    assert {r.author for r in M.heavy_authors(raw, 0.2).collect()} == {"ann"}
    # 3 is not above 0.6 of 5: a share equal to the bound stays.
    assert M.heavy_authors(raw, 0.6).count() == 0
    kept = M.without_heavy_authors(raw, 0.2)
    assert sorted(r.msg_seq for r in kept.collect()) == [3, 4, 5, 6]
    with pytest.raises(ValueError):
        M.heavy_authors(raw, 1.0)
    volumes = {(r.author, r.day): (r.messages, r.day_messages)
               for r in M.author_volumes(raw).collect()}
    assert volumes == {("ann", dt.date(2024, 1, 1)): (2, 3), ("ann", dt.date(2024, 1, 2)): (1, 2),
                       ("bob", dt.date(2024, 1, 2)): (1, 2), ("cy", dt.date(2024, 1, 1)): (1, 3)}


@pytest.mark.parametrize("scale", SCALES)
def test_report_without_automated(spark, scale):
    folder = data_dir(scale)
    heavy = heavy_names(table(folder, "status_stream"), 0.05)
    if scale != "odd":
        assert heavy
    schema = jobs.ingest_backfill(spark, folder).schema
    posts = spark.createDataFrame(ingested_rows(folder, lambda r: r["author"] not in heavy), schema)
    built = report.topic_report(posts, "orbit", "Last week", dt.date(2024, 1, 30))
    want_cols, want = spark_rows(built.sections)
    built.unpersist()
    cols, got = spark_rows(jobs.report_without_automated(spark, folder))
    assert cols == want_cols == ["section", "rank", "token", "occurrences"]
    assert got == want
