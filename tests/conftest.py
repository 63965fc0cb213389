"""Shared fixtures: a local Spark session, the test-data folders and a
DuckDB runner for the SQL statements that state what a job returns."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile
from collections import Counter

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

os.environ.setdefault("TZ", "UTC")

TABLES = ["page_clicks", "click_feed", "text_lines", "login_attempts", "order_events",
          "app_payments", "gateway_payments", "user_actions", "action_rules"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from evflow.session import build_session
    scratch = tempfile.mkdtemp(prefix="evflow-test-")
    session = build_session(
        "local[4]", app_name="evflow-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType, TimestampNTZType
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_norm(v) for v in r) for r in df.select(cols).collect())


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], Counter]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
    return names, rows


def assert_same(df, sql: str, data_dir: str):
    names, expected = duck_rows(sql, data_dir)
    assert list(df.columns) == names, (df.columns, names)
    got = spark_rows(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(expected.values())}; "
            f"missing {missing}; unexpected {extra}")
