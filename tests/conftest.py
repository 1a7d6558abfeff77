"""Shared fixtures: one local Spark session and the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd is read from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("movies", "ratings", "tags", "report_requests")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("filmtally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="filmtally-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark, tmp_path) -> str:
    """A fresh folder for one test's outputs."""
    return str(tmp_path)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the dataset's tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows_of(values) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in values]


def same_bag(got, expected) -> bool:
    """Multiset equality of rows, with floats compared to 9 places."""
    return sorted(rows_of(got), key=_key) == sorted(rows_of(expected), key=_key)
