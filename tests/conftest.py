"""Shared fixtures: one local Spark session and the folders of landed tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from tarmac.session import local_session
from tarmac.sources.schemas import TABLES


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="tarmac-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest table set (fast end-to-end runs)."""
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """The ten-times larger set used for the SQL comparisons."""
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small set with nulls, repeated rows and repeated keys."""
    return str(data_root() / "odd")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table as a view of its own name, UTC clock."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
