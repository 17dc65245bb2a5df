"""Shared fixtures: one local Spark session and helpers to compare results with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from clickscrub.session import build_session
from clickscrub.sources.tables import SHOP_TABLES


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "clickscrub-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return str(data_root() / "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*SHOP_TABLES, "club_orders", "club_order_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return "<NULL>"
    if isinstance(v, float):
        return "<NULL>" if math.isnan(v) else f"{v:.9g}"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _canon(v.item())
    return str(v)


def canonical(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return sorted(tuple(_canon(v) for v in row) for row in frame.itertuples(index=False))


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    """The Spark result and the SQL result hold the same multiset of rows."""
    got = spark_df.toPandas()
    expected = duck(tables_dir).execute(sql).df()
    assert sorted(got.columns) == sorted(expected.columns)
    cols = list(got.columns)
    assert canonical(got, cols) == canonical(expected, cols)
