"""Streaming ingest and the record and archive layouts.

The stream must give the same rows as the batch ingest, also when it is
stopped and restarted with more input, and every stored envelope must decode
back to the text it was made from.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from postlens import jobs
from postlens.operators.messages import from_envelope, ingest_posts
from postlens.sources.tables import read_table

from .compare import rows_of, spark_rows
from .conftest import data_dir


def _split_feed(folder: str, out: str, parts: int) -> list[str]:
    """Write the raw table as ``parts`` files of consecutive rows; return their paths."""
    rows = pq.read_table(f"{folder}/status_stream.parquet").sort_by("msg_seq")
    step = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{out}/part-{i}.parquet"
        pq.write_table(rows.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_ingest_stream_job_equals_backfill_job(spark):
    folder = data_dir("odd")
    _, streamed = spark_rows(jobs.ingest_stream(spark, folder))
    _, batch = spark_rows(jobs.ingest_backfill(spark, folder))
    assert streamed == batch


def test_envelope_feed_decodes_to_ingested_text(spark):
    folder = data_dir("odd")
    lines = jobs.envelope_feed(spark, folder)
    assert lines.columns == ["envelope"]
    envelopes = [r["envelope"] for r in lines.collect()]
    assert all(json.loads(e)[0].keys() == {"tweet"} for e in envelopes)
    decoded = rows_of((json.loads(e)[0]["tweet"],) for e in envelopes)
    _, want = spark_rows(ingest_posts(read_table(spark, folder, "status_stream")).select("text"))
    assert decoded == want


def test_write_records_round_trip(spark):
    folder = data_dir("odd")
    stored = jobs.write_records(spark, folder)
    back = from_envelope(stored.withColumnRenamed("envelope", "text")).select("text")
    _, got = spark_rows(back)
    _, want = spark_rows(read_table(spark, folder, "post_archive").select("text"))
    assert got == want


def closed_day_volumes(folder: str, lateness: dt.timedelta):
    rows = pq.read_table(f"{folder}/status_stream.parquet").to_pylist()
    arrivals = [r["arrived_at"].astimezone(dt.timezone.utc).replace(tzinfo=None) for r in rows]
    watermark = max(arrivals) - lateness
    per_author = {}
    for r, arrived in zip(rows, arrivals):
        if r["author"] is None:
            continue
        key = (r["author"], arrived.date())
        per_author[key] = per_author.get(key, 0) + 1
    per_day = {}
    for (_, day), n in per_author.items():
        per_day[day] = per_day.get(day, 0) + n
    closed = {d for d in per_day if dt.datetime.combine(d + dt.timedelta(days=1), dt.time()) <= watermark}
    return rows_of((a, d, n, per_day[d], n / per_day[d]) for (a, d), n in per_author.items() if d in closed)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_author_volume_stream_writes_closed_days(spark, scale):
    folder = data_dir(scale)
    want = closed_day_volumes(folder, dt.timedelta(days=1))
    assert want
    cols, got = spark_rows(jobs.author_volume_stream(spark, folder))
    assert cols == ["author", "day", "messages", "day_messages", "share"]
    assert got == want


def test_first_delivery_stream_equals_batch(spark):
    folder = data_dir("odd")
    assert spark_rows(jobs.first_delivery_stream(spark, folder)) == spark_rows(jobs.first_delivery_ingest(spark, folder))


@pytest.mark.parametrize("parts", [1, 3])
def test_feed_table_stored_as_a_file_or_as_a_folder(spark, scratch_dir, parts):
    """Author volumes of a feed whose table is a single file or a folder of several."""
    feed = pq.read_table(f"{data_dir('sf0.001')}/status_stream.parquet")
    table = os.path.join(scratch_dir, "status_stream.parquet")
    if parts == 1:
        pq.write_table(feed, table)
    else:
        os.mkdir(table)
        size = -(-len(feed) // parts)
        for i in range(parts):
            pq.write_table(feed.slice(i * size, size), f"{table}/part-{i}.parquet")
    _, want = spark_rows(jobs.author_volume_stream(spark, data_dir("sf0.001")))
    _, got = spark_rows(jobs.author_volume_stream(spark, scratch_dir))
    assert got == want and sum(want.values()) > 0
    assert jobs.read_status_stream(spark, scratch_dir).count() == len(feed)
