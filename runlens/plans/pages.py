"""Long reports stored in display order, so that any page is read directly.

Sorting a report for page n keeps all rows up to that page in one task.  Here
the report is sorted once into ranges that lie side by side.  A small list says
where each range starts, and a page reads only the range or two that hold it.
Pages of one stored report always fit together, even if its order has ties.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

STORED = "name string, version string, folder string"

_PLACE_BITS = 33
"""``monotonically_increasing_id`` counts a partition's rows in these bits and the partitions above them."""


def store_pages(report: DataFrame, order: list[Column], folder: str, n_ranges: int | None = None) -> None:
    """Write ``report`` in the given order to a new folder.

    The order should tell most rows apart: rows alike in it end up in one range.
    """
    ranges = report.repartitionByRange(*order) if n_ranges is None else report.repartitionByRange(n_ranges, *order)
    numbered = ranges.sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    numbered.select(
        "*", F.col("_id").bitwiseAND(2**_PLACE_BITS - 1).alias("_place"),
        F.shiftright("_id", _PLACE_BITS).cast("int").alias("_range"),
    ).drop("_id").write.partitionBy("_range").parquet(f"{folder}/rows")
    report.sparkSession.read.schema("_place bigint, _range int").parquet(f"{folder}/rows").groupBy("_range").agg(
        F.count("*").alias("size")).coalesce(1).write.parquet(f"{folder}/ranges")


def published_pages(spark: SparkSession, root: str, name: str, version: str, report: DataFrame, order: list[Column]) -> str:
    """The folder with the pages of a report on one version of the facts, stored first if it isn't yet.

    A folder counts once ``<root>/pages/stored`` names it, so a stopped run leaves nothing that a reader would see.
    """
    stored = f"{root.rstrip('/')}/pages/stored"
    try:
        found = spark.read.schema(STORED).parquet(stored).where(
            (F.col("name") == name) & (F.col("version") == version)).first()
    except AnalysisException:
        found = None
    folder = found["folder"] if found else uuid.uuid4().hex
    path = f"{root.rstrip('/')}/pages/{folder}"
    if not found:
        store_pages(report, order, path)
        spark.createDataFrame([(name, version, folder)], STORED).coalesce(1).write.mode("append").parquet(stored)
    return path


def read_page(spark: SparkSession, folder: str, schema: StructType, page_no: int, per_page: int) -> DataFrame:
    """Rows of the 1-based page ``page_no`` of a stored report of this schema, with ``row_no`` numbering them in the whole order.

    A page beyond the end is empty.
    """
    first, start, starts = (page_no - 1) * per_page, 0, {}
    for row in spark.read.schema("_range int, size bigint").parquet(f"{folder}/ranges").orderBy("_range").collect():
        if start < first + per_page and start + row["size"] > first:
            starts[row["_range"]] = start
        start += row["size"]
    wanted, row_no = F.lit(False), F.lit(None).cast("bigint")
    for part, begin in starts.items():
        own = F.col("_range") == part
        wanted = wanted | (own & F.col("_place").between(first - begin, first + per_page - begin - 1))
        row_no = F.when(own, F.col("_place") + begin + 1).otherwise(row_no)
    stored = StructType([*schema.fields]).add("_place", "long").add("_range", "integer")
    return spark.read.schema(stored).parquet(f"{folder}/rows").where(F.col("_range").isin(list(starts)) & wanted).withColumn(
        "row_no", row_no).select(*schema.fieldNames(), "row_no")


def count_rows(spark: SparkSession, folder: str) -> int:
    """Number of rows of a stored report."""
    return spark.read.schema("_range int, size bigint").parquet(f"{folder}/ranges").agg(F.sum("size")).first()[0] or 0
