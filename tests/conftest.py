"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("shop_events", "event_lines", "runs", "run_stages", "run_jobs", "stage_timings")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("shopmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopmart-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{name}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if v is None:
        return ("0",)
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("v", v)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "f" and b[0] == "v" or a[0] == "v" and b[0] == "f":
        return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=abs_)
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    if a[0] == "m" and b[0] == "m" and len(a[1]) == len(b[1]):
        return all(x[0] == y[0] and _close(x[1], y[1], rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple((k[0], k[1:] if k[0] != "f" else (round(k[1], 6),)) for k in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, rel=1e-9):
    """Multiset equality of two row lists, floats compared with a relative tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_sort_key)
    w = sorted(want, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"width differs at row {i}: {a} vs {b}"
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark  {a}\n oracle {b}")
