"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import math
import os
import sys

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from strata.session import local_session
from strata.sources.tables import FEED_TABLES


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="strata-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def sf_root(data_dir: str, sf: str) -> str:
    return os.path.join(data_dir, sf)


def duck(root: str):
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_multiset(rows) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)
