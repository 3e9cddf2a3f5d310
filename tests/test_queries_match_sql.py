"""Every job whose result is fully determined matches its DuckDB statement, which
states the result directly from the raw tables."""

from __future__ import annotations

import pytest

from emporium.plans import jobs
from emporium.plans.duckdb_sql import STATEMENTS, profile_tables_sql
from emporium.sources.raw import EXPORT_NAMES, RAW_COLUMNS

from conftest import assert_same_rows, duckdb_over

CASES = dict(STATEMENTS)
CASES["profile_tables"] = profile_tables_sql(RAW_COLUMNS, EXPORT_NAMES)


def check(spark, raw_dir, name):
    con = duckdb_over(raw_dir)
    df = getattr(jobs, name)(spark, raw_dir)
    expected = con.execute(CASES[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), expected, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, medium_dir, name):
    check(spark, medium_dir, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)
