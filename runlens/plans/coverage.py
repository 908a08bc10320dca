"""Exact numbers of distinct tests over any span of days, from stored bitmaps instead of fact rows.

Every test name has a number, and every day, line of business and app platform
a bitmap of the numbers that ran.  Bitmaps of several days merge into the
bitmap of their span, which plain daily counts can't do.

Snapshot folders of the fact never change, so each is indexed once; after an
incremental refresh only the folder with the changed dates is read.  Names and
bitmaps of one indexing run lie in a folder of their own under
``<root>/coverage/`` and count once ``<root>/coverage/indexed`` names it, so a
stopped run leaves nothing behind that a reader would see.  One job at a time
may index a store, as two would give the same numbers to different names.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from runlens.functions.lineage import checkpointed
from runlens.plans import store

DIMENSIONS = ["automation_lob", "app_platform"]
INDEXED = "folder string, versions array<string>"
NAMES = "test_case string, number bigint"
BITMAPS = "version string, exe_date date, automation_lob string, app_platform string, bucket bigint, tests binary"

SHORT_SPAN, LONG_SPAN = 7, 28


def number_names(names: DataFrame, after: int = 0) -> DataFrame:
    """Each distinct non-NULL ``test_case`` with a number of its own, without gaps from ``after + 1``.

    Names are sorted into ranges that are numbered side by side; only the sizes of the ranges meet in one place.
    """
    ranges = checkpointed(names.select("test_case").where(F.col("test_case").isNotNull()).distinct()
                          .repartitionByRange("test_case").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part").agg(F.count("*").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("test_case"))
    return ranges.join(F.broadcast(starts), "part").select(
        "test_case", (F.col("start") + place + F.lit(after)).cast("bigint").alias("number"))


def _indexed(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The versions that each finished folder of the index covers."""
    try:
        rows = spark.read.schema(INDEXED).parquet(f"{root}/coverage/indexed").collect()  # one row per refresh
    except AnalysisException:
        return {}
    return {f"{root}/coverage/{row['folder']}": row["versions"] for row in rows}


def index_coverage(spark: SparkSession, root: str) -> list[str]:
    """Add the published snapshot folders that have no bitmaps yet; returns their versions."""
    root = root.rstrip("/")
    done = _indexed(spark, root)
    covered = {version for versions in done.values() for version in versions}
    missing = [v for v in store.published_parts(spark, root, "test")[0] if v not in covered]
    if not missing:
        return []
    rows = store.read_versions(spark, root, "test", missing).where(F.col("no_of_runs") > 0)
    known = spark.read.schema(NAMES).parquet(*[f"{folder}/names" for folder in done]) if done else \
        spark.createDataFrame([], NAMES)
    last = known.agg(F.max("number")).first()[0] or 0
    folder = uuid.uuid4().hex
    path = f"{root}/coverage/{folder}"
    number_names(rows.join(known, "test_case", "left_anti"), last).write.parquet(f"{path}/names")
    numbers = known.unionByName(spark.read.schema(NAMES).parquet(f"{path}/names"))
    (
        rows.select("version", "exe_date", *DIMENSIONS, "test_case").distinct().join(numbers, "test_case")
        .groupBy("version", "exe_date", *DIMENSIONS, F.bitmap_bucket_number("number").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("tests"))
        .write.parquet(f"{path}/bitmaps")
    )
    spark.createDataFrame([(folder, missing)], INDEXED).coalesce(1).write.mode("append").parquet(f"{root}/coverage/indexed")
    return missing


def read_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The bitmaps of the published fact, as far as :func:`index_coverage` has seen it."""
    root = root.rstrip("/")
    folders = [f"{folder}/bitmaps" for folder in _indexed(spark, root)]
    if not folders:
        return spark.createDataFrame([], BITMAPS)
    return spark.read.schema(BITMAPS).parquet(*folders).where(store.published_parts(spark, root, "test")[1])


def distinct_tests(bitmaps: DataFrame, start: dt.date, end: dt.date, *by: str) -> DataFrame:
    """Number of distinct tests that ran from ``start`` to ``end``, in total or for each value of some dimensions."""
    merged = bitmaps.where(F.col("exe_date").between(start, end)).groupBy(*by, "bucket").agg(
        F.bitmap_or_agg("tests").alias("tests"))
    return merged.groupBy(*by).agg(F.coalesce(F.sum(F.bitmap_count("tests")), F.lit(0)).alias("tests"))


def rolling_coverage(bitmaps: DataFrame) -> DataFrame:
    """For each line of business and day, the distinct tests of the last 7 and 28 days, and those of them gone quiet.

    ``quiet_tests`` ran in the 28 days but not in the last 7.  A line of business has a row for each day
    up to the last day of the table on which its 28 days hold any test.
    """
    last_day = bitmaps.agg(F.max("exe_date")).first()[0]
    daily = bitmaps.groupBy("automation_lob", "exe_date", "bucket").agg(F.bitmap_or_agg("tests").alias("tests"))
    reach = F.least(F.lit(last_day).cast("date"), F.date_add("exe_date", LONG_SPAN - 1))
    spans = daily.withColumn("day", F.explode(F.sequence("exe_date", reach)))
    recent = F.date_diff("day", "exe_date") < SHORT_SPAN
    merged = spans.groupBy("automation_lob", "day", "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("tests")).alias("long"),
        F.bitmap_count(F.bitmap_or_agg(F.when(recent, F.col("tests")))).alias("short"))
    return merged.groupBy("automation_lob", "day").agg(
        F.coalesce(F.sum("short"), F.lit(0)).alias("tests_7_days"), F.sum("long").alias("tests_28_days"),
    ).withColumn("quiet_tests", F.col("tests_28_days") - F.col("tests_7_days"))
