"""Results do not depend on the session time zone.

Days are UTC dates and posting times are zone-free, so each job must return
the same rows whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import pytest

from postlens import jobs

from .compare import spark_rows
from .conftest import data_dir

ZONED_JOBS = ["parse_statuses", "ingest_backfill", "resolve_lookback", "request_match_counts",
              "legacy_ingest", "raw_search_posts", "author_volume", "delivery_lag"]


@pytest.mark.parametrize("name", ZONED_JOBS)
def test_same_rows_in_other_zones(spark, name):
    folder = data_dir("odd")
    run = getattr(jobs, name)
    _, in_utc = spark_rows(run(spark, folder))
    try:
        for zone in ("America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            _, other = spark_rows(run(spark, folder))
            assert other == in_utc, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
