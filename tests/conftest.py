"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "fct_orders", "fct_order_items", "dim_places", "dim_users", "dim_campaigns",
    "fct_bonus_codes", "disruption_requests", "alert_clicks", "staff_shifts",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shiftcast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.shiftcast.workDir", os.path.join(scratch, "work"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    path = os.path.join(data_root(), "sf0.01")
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, int):
        return v
    if hasattr(v, "is_integer") and not isinstance(v, (dt.date, dt.datetime)):
        return round(float(v), 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, con, sql: str, columns=None):
    columns = columns or spark_df.columns
    got = normalize_rows(spark_df.select(*columns).collect())
    rel = con.sql(sql)
    want_cols = rel.columns
    missing = [c for c in columns if c not in want_cols]
    assert not missing, f"reference lacks columns {missing}"
    want = normalize_rows(con.sql(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall())
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n spark     {g}\n reference {w}"
