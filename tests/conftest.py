"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
is named by the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fleetflow.session import DEFAULT_CONF

TABLES = ["speed_readings", "device_reports", "queue_messages", "queue_positions", "event_mapping",
          "rule_changes", "device_registry"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[8]").appName("fleetflow-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
                      .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="fleetflow-test-ckpt-"))
                      .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request) -> str:
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def duck(tables_dir: str):
    """A DuckDB connection with the stored tables as views under their names."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def pandas_table(tables_dir: str, name: str):
    import pyarrow.parquet as pq
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pandas()


def normal_rows(pdf) -> list[tuple]:
    """Rows as sorted tuples, with timestamps as naive UTC, NaN spelled out and
    byte buffers as bytes, so that frames from Spark and DuckDB compare."""
    import datetime

    import pandas as pd
    df = pdf.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    df = df.astype(object).where(pd.notna(df), None)

    def cell(v):
        if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
            return pd.Timestamp(v)
        if isinstance(v, (bytearray, memoryview)):
            return bytes(v)
        if isinstance(v, float) and v != v:
            return "NaN"
        if hasattr(v, "item") and not isinstance(v, (bytes, str)):
            return v.item()
        return v
    return sorted((tuple(cell(v) for v in row) for row in df.itertuples(index=False, name=None)), key=repr)
