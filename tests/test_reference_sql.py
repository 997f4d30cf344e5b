"""Every job that has reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from postlens import jobs
from postlens.plans.sql import reference_sql

from .compare import duckdb_rows, spark_rows
from .conftest import data_dir

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    got_cols, got = spark_rows(getattr(jobs, name)(spark, folder))
    want_cols, want = duckdb_rows(folder, sql)
    assert got_cols == want_cols
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
