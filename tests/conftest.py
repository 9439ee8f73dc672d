"""Shared fixtures: one local Spark session and helpers to compare results with DuckDB."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime

import pytest

from ledgerline.session import build_session

LOG_TABLES = ["stops", "disposition_codes", "hour_profile", "ridership_monthly", "call_feed",
              "arrivals", "turnstile_entries", "weather_readings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-tests-")
    session = build_session(
        master="local[8]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"), "spark.driver.memory": "12g",
               "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="ledgerline-case-")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(base: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LOG_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def assert_same_rows(df, base: str, sql: str):
    got = rows_of_spark(df)
    want = duckdb_rows(base, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(got.values())
