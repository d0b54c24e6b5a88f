"""Shared fixtures: one local session, the test-data folder and DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest

from lakeshore.lake import Lake
from lakeshore.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="lakeshore-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture()
def lake(spark) -> Lake:
    return Lake.open(spark, "test", isolated=True)


def duck(folder: str):
    """A DuckDB connection with every table of ``folder`` as a view."""
    import duckdb
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(folder, name)}'")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality, numbers compared with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=repr)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y), (x, y)
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                assert u is not None and w is not None and math.isclose(u, w, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == w, (x, y)


def compare_with_sql(df, folder: str, sql: str, rel: float = 1e-9) -> None:
    expected = duck(folder).sql(sql).fetchall()
    assert_same_rows(df.collect(), expected, rel)
