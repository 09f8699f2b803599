"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    scratch = tempfile.mkdtemp(prefix="etlkit-tests-")
    session = (SparkSession.builder.master("local[4]").appName("etlkit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="etlkit-case-")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", 0)
        return ("n", v)
    if isinstance(v, bool):
        return ("n", int(v))
    if isinstance(v, int):
        return ("n", v)
    if v is None:
        return ("", 0)
    return ("s", v)


def _sort_key(row):
    return tuple((k, round(x, 6) if isinstance(x, float) else x) for k, x in row)


def _close(a, b):
    if a[0] != b[0]:
        return False
    if a[0] == "n" and (isinstance(a[1], float) or isinstance(b[1], float)):
        return math.isclose(float(a[1]), float(b[1]), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def duck_rows(sql: str, scale_dir: str, tables: list[str] | None = None):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(scale_dir)):
        if f.endswith(".parquet"):
            name = f[:-8]
            if tables is None or name in tables:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{scale_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(actual_rows, expected_rows, context: str = ""):
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{context}: row width differs"
        for p, q in zip(x, y):
            if not _close(p, q):
                raise AssertionError(f"{context}: row {i} differs:\n  got      {x}\n  expected {y}")
