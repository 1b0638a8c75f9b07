"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "shop_events", "tracks_raw", "city_events", "call_rows", "call_files", "loaded_counts", "event_csv", "track_csv",
    "lineitem", "orders", "customer", "part", "supplier", "nation", "region",
)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def tables_dir(scale: str = "sf0.01") -> str:
    return str(data_root() / scale)


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="daybook-tests-"))


@pytest.fixture(scope="session")
def spark(scratch: Path) -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("daybook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("daybook.workspace", str(scratch / "workspace"))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(scale: str = "sf0.01") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir(scale)}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(sql: str, scale: str = "sf0.01") -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in duck(scale).execute(sql).fetchall()), key=repr)


def assert_same_rows(df, sql: str, scale: str = "sf0.01") -> None:
    got = rows_of(df)
    want = sql_rows(sql, scale)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as printed by ``DataFrame.explain``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
