"""Every query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from meteostar.plans import jobs
from meteostar.streaming import jobs as stream_jobs
from meteostar.plans.sql import reference_sql
from tests.compare import duckdb_rows, same_rows, spark_rows
from tests.conftest import scale_dir

SQL = reference_sql()
# Ordered results whose SQL has no ORDER BY compare as multisets.
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = scale_dir(scale)
    query = getattr(jobs, name, None) or getattr(stream_jobs, name)
    cols, got = spark_rows(query(spark, folder))
    ref_cols, want = duckdb_rows(folder, SQL[name])
    assert cols == ref_cols
    ok, why = same_rows(got, want)
    assert ok, why
