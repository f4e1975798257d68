"""Shared fixtures: a local session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("daily_sales", "stores", "forecast_log", "quotes", "holdings", "risk_params",
          "marketing_contacts", "scoring_requests")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tidecast-test-")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = (SparkSession.builder.master("local[4]")
               .appName("tidecast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dirs() -> dict[str, str]:
    root = data_root()
    return {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "odd")
            if os.path.isdir(os.path.join(root, name))}


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _pairs(left: tuple, right: tuple):
    """The values of both rows side by side, those of lists one by one."""
    for x, y in zip(left, right):
        if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
            yield from _pairs(x, y)
        else:
            yield x, y


def assert_same_rows(actual: list[tuple], expected: list[tuple], digits: int = 9) -> None:
    """Multiset equality, doubles compared to ``digits`` significant digits."""
    a = sorted((tuple(_norm(x, digits) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in _pairs(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=10 ** (2 - digits), abs_tol=10 ** (-digits)), (ra, re_)
            else:
                assert x == y, (ra, re_)


def check_against_sql(spark, data_dir: str, job, sql: str, digits: int = 9, **params) -> list:
    df = job(spark, data_dir, **params)
    cols, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, digits)
    return actual
