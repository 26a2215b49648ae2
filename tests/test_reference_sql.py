"""Every query with reference SQL returns the same rows as its DuckDB statement."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_connection, reference_rows, spark_rows
from hitwave.plans import jobs
from hitwave.reference_sql import reference_names, reference_sql

@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_at_sf001(spark, data_root, name):
    tables_dir = str(data_root / "sf0.01")
    df = getattr(jobs, f"run_{name}")(spark, tables_dir)
    con = duckdb_connection(tables_dir)
    expected = reference_rows(con, reference_sql(name), df.columns)
    actual = spark_rows(df)
    assert actual == expected, diff(expected, actual)


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_on_odd_rows(spark, data_root, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    tables_dir = data_root / "odd"
    if not tables_dir.exists():
        pytest.skip("no odd-row tables next to the scale folders")
    df = getattr(jobs, f"run_{name}")(spark, str(tables_dir))
    con = duckdb_connection(str(tables_dir))
    expected = reference_rows(con, reference_sql(name), df.columns)
    actual = spark_rows(df)
    assert actual == expected, diff(expected, actual)
