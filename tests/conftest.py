"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from funnelkit.session import build_session
from tests.plain_marts import plain_marts


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="funnelkit-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="funnelkit-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row copy of the tables")
    return path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def normalise(rows) -> list:
    """Rows as comparable tuples, sorted (a multiset comparison)."""
    def key(row):
        return tuple((x is None, str(type(x)), str(x)) for x in row)

    return sorted((tuple(_norm(v) for v in r) for r in rows), key=key)


def duck(data_dir: str, sql: str):
    """Run DuckDB SQL over the tables in ``data_dir`` and the plainly built marts."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("raw_events", "ga_export", "extract_lines"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, table in plain_marts(data_dir).items():
        con.register(name, table)
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, data_dir: str, sql: str) -> None:
    """The DataFrame equals the SQL result as a multiset, with the same columns."""
    cols, want = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = normalise(df.collect())
    assert got == normalise(want)
