"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from emporium.session import build_session
from emporium.sources.raw import EXPORT_NAMES


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="emporium-test-")
    session = build_session("local[4]", 4, extra={
        "spark.emporium.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "spark-warehouse"),
    })
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return data_dir("odd")


def duckdb_over(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw export tables as views under their names."""
    con = duckdb.connect()
    for name in EXPORT_NAMES.values():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> list[tuple]:
    """Rows as comparable tuples: decimals as floats rounded to 9 significant digits,
    times as text, sorted so order does not matter."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           if not isinstance(x, tuple) else (False, "t", str(x))
                                           for x in t))


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = normalised(actual), normalised(expected)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y), f"{context}: row widths differ: {x} vs {y}"
        for vx, vy in zip(x, y):
            if isinstance(vx, float) and isinstance(vy, float):
                assert math.isclose(vx, vy, rel_tol=1e-7, abs_tol=1e-7), f"{context}: {x} != {y}"
            else:
                assert vx == vy, f"{context}: {x} != {y}"
