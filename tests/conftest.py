"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from ridelake.schemas import RAW_TABLES
from ridelake.session import build_session
from ridelake.sql_refs import reference_sql


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="ridelake-tests-")
    session = build_session(
        "local[4]", app_name="ridelake-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": checkpoint, "spark.driver.memory": "4g"})
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("f", round(v, 9) if not math.isnan(v) else "nan")
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def reference_rows(root: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    rel = con.sql(reference_sql(name))
    return list(rel.columns), rel.fetchall()


def assert_matches_reference(df, root: str, name: str, float_tol: float = 1e-9):
    """Spark result equals the reference SQL's result as a bag of rows."""
    cols, expected = reference_rows(root, name)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{name}: {len(a)} rows, reference {len(e)}"
    for ra, re_ in zip(a, e):
        assert ra == re_, f"{name}: {ra} != {re_}"
