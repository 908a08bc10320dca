"""Continuously maintained run aggregates with Structured Streaming.

New run files are read as a stream with the declared schema; executions and
catalogs are static tables joined to each micro-batch.  No watermark is set:
a run may arrive any number of days late and still counts, so de-duplication
and aggregation state grow with the number of distinct (group, run) pairs.
On a cluster, run these queries with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on
local disk and in checkpoints rather than in executor memory.

Each query publishes its result through ``foreachBatch``.  A micro-batch
carries the updated groups with their full current values (update output
mode); they are appended under the batch's number, and readers take the newest
row of each group.  Nothing published is ever rewritten, so a stop at any point
loses nothing, and a replayed batch only repeats its own rows.
:func:`merge_updates` writes the current rows of a table to one folder every
so many batches, so that readers need not go through all of them.  Checkpoints
under the caller's folder make a restart resume where it stopped without losing
or double-counting runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.functions.expressions import rate, trim_ws
from runlens.functions.lineage import ensure_checkpoint_dir
from runlens.operators.runs import _measures, eligible_runs, primary_branch
from runlens.sources.load import read_table, table_path
from runlens.sources.schemas import TEST_RUNS, rollup_keys

# Version of the streaming queries' state layout.  A change that makes old
# checkpoints unreadable (new grouping keys, new stateful operators) bumps it,
# so the query starts from a fresh checkpoint instead of failing to resume.
STATE_VERSION = "v2"


@dataclass(frozen=True)
class StreamTarget:
    """Where a streaming query keeps its checkpoint and publishes its table."""

    checkpoint: str
    table: str


def target(root: str, name: str) -> StreamTarget:
    """Checkpoint and table folders of one streaming query under a store root."""
    base = f"{root.rstrip('/')}/streaming/{STATE_VERSION}/{name}"
    return StreamTarget(f"{base}/checkpoint", f"{base}/table")


def run_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``test_runs`` files as a stream, oldest files first, with the declared schema.

    The glob matches the table whether it is a single Parquet file or a
    folder of files that keeps receiving new ones.
    """
    stream = spark.readStream.schema(TEST_RUNS)
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(table_path(source_dir, "test_runs") + "*")


MERGES = "upto bigint, folder string"
MERGE_EVERY = 50
"""Batches after which a published table is merged."""


def _last_merge(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """The last batch contained in the newest merged folder, and that folder."""
    try:
        row = spark.read.schema(MERGES).parquet(f"{table}/merges").orderBy(F.col("upto").desc(), "folder").first()
    except AnalysisException:
        row = None
    return (row["upto"], row["folder"]) if row else (-1, None)


def _newest_rows(spark: SparkSession, table: str, schema: StructType, keys: list[str],
                 upto: int | None = None) -> DataFrame:
    merged_upto, folder = _last_merge(spark, table)
    stamped = StructType([*schema.fields]).add("written_at", "timestamp").add("batch_id", "long")
    rows = spark.read.schema(stamped).parquet(f"{table}/updates").where(F.col("batch_id") > merged_upto)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    if folder is not None:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{table}/{folder}").select(
            "*", F.lit(None).cast("timestamp").alias("written_at"), F.lit(merged_upto).cast("long").alias("batch_id")))
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = F.max_by(F.struct(*values), F.struct("batch_id", "written_at")).alias("_newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, "_newest.*").select(*schema.fieldNames())


def read_published(spark: SparkSession, table: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current row of each group of a published table; empty with ``schema`` before its first batch."""
    try:
        return _newest_rows(spark, table, schema, keys)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def merge_updates(spark: SparkSession, table: str, schema: StructType, keys: list[str]) -> None:
    """Write the current row of each group to one new folder, from which readers then start.

    The newest batch may still be in the middle of its commit, so it stays out.
    """
    newest = spark.read.parquet(f"{table}/updates").agg(F.max("batch_id")).first()[0]
    if newest is None or newest - 1 <= _last_merge(spark, table)[0]:
        return
    folder = f"merged/{uuid.uuid4().hex}"
    _newest_rows(spark, table, schema, keys, upto=newest - 1).write.parquet(f"{table}/{folder}")
    spark.createDataFrame([(newest - 1, folder)], MERGES).coalesce(1).write.mode("append").parquet(f"{table}/merges")


def publish_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Append a micro-batch's groups under its number."""
    batch.withColumn("written_at", F.lit(dt.datetime.now(dt.timezone.utc))).withColumn(
        "batch_id", F.lit(batch_id).cast("long")
    ).write.mode("append").partitionBy("batch_id").parquet(f"{table}/updates")


def publish_stream(query_df: DataFrame, keys: list[str], tgt: StreamTarget, name: str, available_now: bool = True) -> None:
    """Run a streaming query that publishes the groups each batch changes, and merge them every ``MERGE_EVERY`` batches."""
    spark, schema = query_df.sparkSession, query_df.schema
    ensure_checkpoint_dir(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, batch_id, tgt.table)
        if (batch_id + 1) % MERGE_EVERY == 0:
            merge_updates(spark, tgt.table, schema, keys)

    writer = (
        query_df.writeStream.outputMode("update")
        .option("checkpointLocation", tgt.checkpoint)
        .foreachBatch(publish)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


ROLLUP_KEYS = rollup_keys("test")


def streaming_run_rollup(spark: SparkSession, source_dir: str, root: str,
                         config: ReportConfig = DEFAULT_CONFIG,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the primary-branch distinct-run rollup current as runs arrive; returns the published table."""
    runs = run_stream(spark, source_dir, max_files_per_trigger)
    executions = read_table(spark, source_dir, "test_executions")
    catalog = read_table(spark, source_dir, "method_catalog")
    rows = primary_branch(eligible_runs(runs, executions, config), catalog, config)
    keyed = rows.select(
        *[(F.col("test_method") if k == "test_case" else F.col("ticket_id") if k == "bug_id" else F.col(k)).alias(k)
          for k in ROLLUP_KEYS],
        "run_id",
    )
    # Distinct (group, run) pairs, then one count per group: repeats and re-ingested copies count once.
    counted = keyed.dropDuplicates([*ROLLUP_KEYS, "run_id"]).groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("_runs")
    )
    out = counted.select(*ROLLUP_KEYS, *_measures(F.col("_runs")))
    tgt = target(root, "run_rollup")
    publish_stream(out, ROLLUP_KEYS, tgt, f"run_rollup_{abs(hash(tgt.table))}")
    return read_published(spark, tgt.table, out.schema, ROLLUP_KEYS)


def streaming_daily_pass_rate(spark: SparkSession, source_dir: str, root: str,
                              config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily distinct-run pass rate per app platform, revised as late runs arrive."""
    runs = run_stream(spark, source_dir)
    eligible = eligible_runs(runs, read_table(spark, source_dir, "test_executions"), config)
    keys = ["exe_date", "app_platform"]
    every = eligible.dropDuplicates([*keys, "run_id"]).select(*keys, F.lit(1).alias("_r"), F.lit(0).alias("_p"))
    passed = (
        eligible.where(F.col("result") == F.lit("PASSED"))
        .dropDuplicates([*keys, "run_id"])
        .select(*keys, F.lit(0).alias("_r"), F.lit(1).alias("_p"))
    )
    daily = every.unionByName(passed).groupBy(*keys).agg(
        F.sum("_r").cast("long").alias("runs"), F.sum("_p").cast("long").alias("passed_runs")
    ).withColumn("pass_rate", rate("passed_runs", "runs"))
    tgt = target(root, "daily_pass_rate")
    publish_stream(daily, keys, tgt, f"daily_pass_rate_{abs(hash(tgt.table))}")
    return read_published(spark, tgt.table, daily.schema, keys)


def streaming_run_dedup(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Publish each run id once when first seen, and keep per-run copy statistics.

    Two queries share the stream: the first appends every run id exactly once
    to the ``first_seen`` table (append mode, state keyed by run id); the
    second maintains first/last ingest date and copy count per run id.
    """
    runs = run_stream(spark, source_dir)
    first = target(root, "run_first_seen")
    (
        runs.dropDuplicates(["run_id"])
        .writeStream.outputMode("append")
        .option("checkpointLocation", first.checkpoint)
        .trigger(availableNow=True)
        .format("parquet")
        .start(first.table)
        .awaitTermination()
    )
    stats = (
        run_stream(spark, source_dir)
        .groupBy("run_id")
        .agg(
            F.min("ingest_date").alias("first_ingest"),
            F.max("ingest_date").alias("last_ingest"),
            F.count(F.lit(1)).cast("long").alias("copies"),
        )
    )
    tgt = target(root, "run_copies")
    publish_stream(stats, ["run_id"], tgt, f"run_copies_{abs(hash(tgt.table))}")
    return read_published(spark, tgt.table, stats.schema, ["run_id"])


def streaming_ticket_first_seen(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """First appearance of each ticket on incoming runs, revised when an earlier run arrives late."""
    runs = run_stream(spark, source_dir).withColumn("ticket", F.upper(trim_ws("ticket_id")))
    tickets = runs.where(F.col("ticket").isNotNull() & (F.col("ticket") != F.lit("")))
    earliest = tickets.select(
        "ticket",
        F.lit(0).alias("_r"),
        F.when(F.col("created_at").isNotNull(), F.struct("created_at", "run_id")).alias("_first"),
    )
    distinct_runs = tickets.dropDuplicates(["ticket", "run_id"]).select(
        "ticket", F.lit(1).alias("_r"), F.lit(None).cast("struct<created_at:bigint,run_id:string>").alias("_first")
    )
    agg = earliest.unionByName(distinct_runs).groupBy("ticket").agg(
        F.min("_first").alias("_first"), F.sum("_r").cast("long").alias("runs")
    )
    out = agg.select(
        "ticket",
        F.timestamp_millis(F.col("_first.created_at")).alias("first_seen"),
        F.col("_first.run_id").alias("first_run_id"),
        "runs",
    )
    tgt = target(root, "ticket_first_seen")
    publish_stream(out, ["ticket"], tgt, f"ticket_first_seen_{abs(hash(tgt.table))}")
    return read_published(spark, tgt.table, out.schema, ["ticket"])
