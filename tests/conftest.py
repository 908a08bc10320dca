"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from compare import data_dir
from runlens.sources.schemas import SOURCE_SCHEMAS


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*SOURCE_SCHEMAS, "run_retries"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("runlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    if not SparkSession.getActiveSession():
        # Tests run on one machine; a cluster names its shared folder itself.
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="runlens-tests-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = _duck(sf_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    con = _duck(odd_dir)
    yield con
    con.close()


@pytest.fixture()
def scratch(tmp_path) -> str:
    """A fresh folder for stores, checkpoints and published tables of one test."""
    return str(tmp_path)
