"""Scanning the source tables.

Each source is a Parquet dataset named after the table under one location
(``<location>/<table>.parquet``, a file or a directory of files).  Tables are
read with their declared schemas so the plan carries exact types and Parquet
can prune columns and push filters down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from runlens.sources.schemas import RUN_RETRIES, SOURCE_SCHEMAS


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(location, name))


@dataclass(frozen=True)
class Sources:
    """The eleven source tables of the fact pipeline, as lazy DataFrames."""

    test_runs: DataFrame
    test_executions: DataFrame
    method_catalog: DataFrame
    case_catalog: DataFrame
    feature_catalog: DataFrame
    issues: DataFrame
    issue_changelog: DataFrame
    projects: DataFrame
    issue_platform_counts: DataFrame
    holidays: DataFrame
    excluded_methods: DataFrame


def load_sources(spark: SparkSession, location: str) -> Sources:
    """Scan all eleven sources under ``location``."""
    return Sources(**{name: read_table(spark, location, name) for name in SOURCE_SCHEMAS})


def load_run_retries(spark: SparkSession, location: str) -> DataFrame:
    """Links from a re-run to the run that it retries; the facts do not need them."""
    return spark.read.schema(RUN_RETRIES).parquet(table_path(location, "run_retries"))
