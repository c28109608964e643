"""Shared fixtures: one local Spark session, the test table folders and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from syllabus_lake.session import build_session
from syllabus_lake.sources.tables import RAW_SCHEMAS, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="syllabus-tests-")
    session = build_session(
        "local[4]",
        shuffle_partitions=4,
        # Some tests hold a cell of over 100 MB several times.
        **{"spark.checkpoint.dir": scratch, "spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    import duckdb

    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(sf001, name)}')")
    yield con
    con.close()


def normal(value):
    """A comparable, hashable form of a cell from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normal(v) for v in r) for r in records]


def same_multiset(left: list[tuple], right: list[tuple]) -> bool:
    def key(r):
        return tuple((v is None, repr(v)) for v in r)

    return sorted(left, key=key) == sorted(right, key=key)
