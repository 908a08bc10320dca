"""Stored fact tables: snapshots, publication and the refresh log.

Layout under a store root (a folder on shared storage)::

    <root>/<table>/snapshots/version=<version>/exe_date=YYYY-MM-DD/part-*.parquet
    <root>/<table>/inputs/<name>/        digests of the inputs that a publication was made from
    <root>/<table>/published/            one row per publication (append only)
    <root>/refresh_log/                  one row per refresh attempt (append only)

A full load writes a brand-new snapshot folder and, only after that write has
committed, appends a publication row naming it.  Readers pick the newest
publication, so they always see a complete snapshot (the old one until the
new one is published) and a failed or stopped load leaves nothing visible.
An incremental load writes a folder with the changed dates only; its
publication row names the older folders that still hold the other dates.
Old snapshot folders are never deleted by the library; retention is left to
the storage's own lifecycle rules.

The store root is taken from the caller.  :func:`default_store_root` derives
one from the session's ``spark.checkpoint.dir``, the shared folder a cluster
names for durable job state.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from runlens.functions.lineage import shared_checkpoint_dir
from runlens.sources.schemas import REFRESH_LOG, stored_fact_schema

TABLES = {"test": "test_fact", "scenario": "scenario_fact"}
# ``parts`` lists the folders that make up the table and which dates to take from each (NULL: all).
PUBLISHED_SCHEMA = ("version string, published_at timestamp, rows_written bigint, "
                    "parts array<struct<version: string, dates: array<date>>>, inputs string")


def default_store_root(spark: SparkSession, source_location: str | None = None) -> str:
    """A store root under the session's checkpoint folder, one per source location."""
    base = shared_checkpoint_dir(spark)
    suffix = hashlib.sha1((source_location or "default").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/runlens-store/{suffix}"


def conform_fact(fact: DataFrame, grain: str, loaded_at: dt.datetime | None) -> DataFrame:
    """Project a built fact to its 27 stored columns by name, stamping the load time.

    Columns absent from ``fact`` are filled with typed NULLs; ``issue_id`` is
    stored as its decimal text.  ``loaded_at=None`` leaves the stamp off.
    """
    schema = stored_fact_schema(grain, with_load_time=False)
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in fact.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    if loaded_at is not None:
        cols.append(F.lit(loaded_at).cast("timestamp").alias("last_updated"))
    return fact.select(*cols)


def _table_dir(root: str, grain: str) -> str:
    return f"{root.rstrip('/')}/{TABLES[grain]}"


def _layout(df: DataFrame) -> DataFrame:
    """Cluster rows by execution date, sorted for Parquet statistics.

    Adaptive execution measures the dates and writes a large one with several tasks.
    """
    return df.hint("rebalance", "exe_date").sortWithinPartitions("build_version", "automation_lob", "app_platform")


def _publication(spark: SparkSession, root: str, grain: str) -> Row | None:
    try:
        pub = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{_table_dir(root, grain)}/published")
    except AnalysisException:
        return None
    return pub.orderBy(F.col("published_at").desc(), F.col("version").desc()).first()


def published_version(spark: SparkSession, root: str, grain: str) -> str | None:
    """The newest published snapshot version of a fact table, or None before the first load."""
    latest = _publication(spark, root, grain)
    return latest and latest["version"]


def published_parts(spark: SparkSession, root: str, grain: str) -> tuple[list[str], Column]:
    """The versions whose folders make up the published table, and which of their rows (``version``, ``exe_date``) count."""
    latest = _publication(spark, root, grain)
    parts = latest["parts"] if latest else []
    wanted = F.lit(False)
    for part in parts:
        dates = F.lit(True) if part["dates"] is None else F.col("exe_date").isin(part["dates"])
        wanted = wanted | ((F.col("version") == F.lit(part["version"])) & dates)
    return [part["version"] for part in parts], wanted


def read_versions(spark: SparkSession, root: str, grain: str, versions: list[str]) -> DataFrame:
    """All rows of the given snapshot folders, with their ``version``."""
    folder = f"{_table_dir(root, grain)}/snapshots"
    return spark.read.schema(stored_fact_schema(grain).add("version", "string")).option("basePath", folder).parquet(
        *[f"{folder}/version={version}" for version in versions])


def _published_rows(spark: SparkSession, root: str, grain: str) -> DataFrame | None:
    """The published rows with the ``version`` whose folder holds them."""
    versions, wanted = published_parts(spark, root, grain)
    return read_versions(spark, root, grain, versions).where(wanted) if versions else None


def read_fact(spark: SparkSession, root: str, grain: str) -> DataFrame:
    """The published fact table; empty but typed before the first load."""
    schema = stored_fact_schema(grain)
    rows = _published_rows(spark, root, grain)
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())


def parts_without(spark: SparkSession, root: str, grain: str, dates: list[dt.date]) -> list[tuple[str, list[dt.date]]]:
    """The folders of the published table and the dates taken from each, leaving out ``dates``."""
    rows = _published_rows(spark, root, grain)
    left = rows.where(~F.col("exe_date").isin(dates)).groupBy("version").agg(F.collect_set("exe_date").alias("dates"))
    return [(r["version"], sorted(r["dates"])) for r in left.collect()]


def read_inputs(spark: SparkSession, root: str, grain: str, schemas: dict[str, str]) -> dict[str, DataFrame] | None:
    """The tables saved by :func:`save_inputs` for the newest publication, or None if it has none."""
    latest = _publication(spark, root, grain)
    if latest is None or latest["inputs"] is None:
        return None
    folder = f"{_table_dir(root, grain)}/inputs/{latest['inputs']}"
    return {name: spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in schemas.items()}


def save_inputs(tables: dict[str, DataFrame], root: str, grain: str) -> str:
    """Write what a publication is made from; nothing reads it before a publication names it."""
    name = uuid.uuid4().hex
    for table, rows in tables.items():
        rows.coalesce(1).write.mode("errorifexists").parquet(f"{_table_dir(root, grain)}/inputs/{name}/{table}")
    return name


def publish_again(spark: SparkSession, root: str, grain: str, inputs: str) -> None:
    """Publish the same rows as made from newer inputs."""
    latest = _publication(spark, root, grain)
    _append_publication(spark, root, grain, (
        latest["version"], dt.datetime.now(dt.timezone.utc), 0, latest["parts"], inputs))


def _append_publication(spark: SparkSession, root: str, grain: str, row: tuple) -> None:
    spark.createDataFrame([row], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{_table_dir(root, grain)}/published")


@dataclass(frozen=True)
class SnapshotResult:
    version: str
    rows_written: int
    published_at: dt.datetime


def write_snapshot(fact_rows: DataFrame, root: str, grain: str,
                   keep: list[tuple[str, list[dt.date]]] | None = None, inputs: str | None = None) -> SnapshotResult:
    """Write stored fact rows as a new snapshot, then publish it.

    ``keep`` names older folders, with dates, that stay part of the table (see
    :func:`parts_without`), ``inputs`` the saved tables that the rows were made
    from (see :func:`save_inputs`).  Duplicated rows are kept.  The row count comes from the written files' footers, so
    the data is scanned once.
    """
    spark = fact_rows.sparkSession
    now = dt.datetime.now(dt.timezone.utc)
    version = f"{now.strftime('%Y%m%dT%H%M%S%fZ')}-{uuid.uuid4().hex[:8]}"
    path = f"{_table_dir(root, grain)}/snapshots/version={version}"
    _layout(fact_rows).write.mode("errorifexists").partitionBy("exe_date").parquet(path)
    rows = spark.read.schema(stored_fact_schema(grain)).parquet(path).count()
    published_at = dt.datetime.now(dt.timezone.utc)
    _append_publication(spark, root, grain, (version, published_at, rows, [*(keep or []), (version, None)], inputs))
    return SnapshotResult(version, rows, published_at)


def append_log(spark: SparkSession, root: str, rows: list[tuple]) -> DataFrame:
    """Append refresh attempts to the refresh log and return them as a DataFrame."""
    df = spark.createDataFrame(rows, REFRESH_LOG)
    df.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/refresh_log")
    return df


def read_refresh_log(spark: SparkSession, root: str) -> DataFrame:
    """The refresh log; empty but typed before the first refresh."""
    try:
        return spark.read.schema(REFRESH_LOG).parquet(f"{root.rstrip('/')}/refresh_log")
    except AnalysisException:
        return spark.createDataFrame([], REFRESH_LOG)
