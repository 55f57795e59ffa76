"""Shared fixtures: one local Spark session and helpers that compare a job with DuckDB."""

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "ad_catalog",
    "campaign_budgets",
    "ad_event_records",
    "ad_event_csv",
    "campaign_metric_rows",
    "ad_metric_rows",
    "ad_journey_events",
)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("adlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="adlens-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per stored table below ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "year") and hasattr(v, "hour"):
        return pd.Timestamp(v)
    if type(v).__name__ == "Decimal":
        return float(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(records) -> list:
    return sorted(
        (tuple(_normal(v) for v in r) for r in records),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def assert_same_rows(df, con, sql, float_tol=1e-6):
    """The job's rows equal the SQL's rows as a multiset (columns by position)."""
    got = rows_of(tuple(r) for r in df.collect())
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
