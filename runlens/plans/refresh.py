"""Refreshing the stored facts and reporting on their state.

``refresh_facts`` is the scheduled entry point: it rebuilds both facts from
the sources, publishes each one independently (one failing does not block
the other) and logs every attempt.  ``incremental_refresh`` brings a fact up
to date by rebuilding only the execution dates whose inputs changed.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.functions.lineage import checkpointed
from runlens.operators.facts import build_fact
from runlens.operators.runs import created_between, eligible_runs
from runlens.plans import changes, store
from runlens.sources.load import Sources


@dataclass(frozen=True)
class RefreshResult:
    """Outcome of one refresh: ``success``, ``partial`` or ``failed``, and the log rows it appended."""

    outcome: str
    log: DataFrame


def _outcome(statuses: list[str]) -> str:
    ok = sum(s == "success" for s in statuses)
    return "success" if ok == len(statuses) else ("failed" if ok == 0 else "partial")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def refresh_facts(
    spark: SparkSession,
    sources: Sources,
    root: str,
    config: ReportConfig = DEFAULT_CONFIG,
    grains: tuple[str, ...] = ("test", "scenario"),
) -> RefreshResult:
    """Rebuild and publish both facts, appending one refresh-log row per attempt.

    The facts are built concurrently (one driver thread per fact submits its
    own Spark jobs), each published on its own, so one failure does not block
    the other.  Eligible runs are scanned once and kept (memory, spilling to
    disk) for both grains; a lost executor only recomputes its cached blocks.
    The log rows are appended together at the end, each with the outcome of the
    whole refresh (success, partial or failed) in its details.
    """
    eligible = eligible_runs(sources.test_runs, sources.test_executions, config).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    def attempt(grain: str) -> tuple:
        try:
            loaded_at = _now()
            fact = build_fact(sources, grain, config, eligible=eligible, with_rank=False)
            result = store.write_snapshot(store.conform_fact(fact, grain, loaded_at), root, grain)
            row = (store.TABLES[grain], _now(), result.rows_written, "success",
                   f"published snapshot {result.version}")
        except Exception as exc:  # every failure is logged; the other fact is unaffected
            row = (store.TABLES[grain], _now(), 0, f"error: {exc}", type(exc).__name__)
        return row

    try:
        with ThreadPoolExecutor(max_workers=max(1, len(grains))) as pool:
            rows = list(pool.map(attempt, grains))
    finally:
        eligible.unpersist()
    outcome = _outcome([r[3] for r in rows])
    return RefreshResult(outcome, store.append_log(spark, root, [(*r[:4], f"{outcome} refresh: {r[4]}") for r in rows]))


def _compare_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """Each row of ``new`` and ``old`` once, ``is_new`` and ``is_old`` telling where it stands, with its old load time.

    Repeated rows are numbered, so each copy finds its counterpart.
    """
    columns = new.columns
    both = new.withColumn("last_updated", F.lit(None).cast("timestamp")).withColumn("_new", F.lit(True)).unionByName(
        old.withColumn("_new", F.lit(False)))
    copies = Window.partitionBy(*columns, "_new").orderBy("last_updated")
    return (
        both.repartition(*columns).withColumn("_copy", F.row_number().over(copies))
        .groupBy(*columns, "_copy")
        .agg(F.max("last_updated").alias("last_updated"), F.bool_or("_new").alias("is_new"),
             F.bool_or(~F.col("_new")).alias("is_old"))
        .drop("_copy")
    )


def incremental_refresh(
    spark: SparkSession,
    sources: Sources,
    root: str,
    config: ReportConfig = DEFAULT_CONFIG,
    grain: str = "test",
) -> RefreshResult:
    """Bring a stored fact up to date, reading and writing only execution dates whose inputs changed.

    Digests saved with the published fact tell on which dates runs, issues,
    catalogs or holidays changed (see :mod:`runlens.plans.changes`).  The fact
    is rebuilt for those dates alone and compared with the published rows.
    Rows that did not change keep their load time, also on a changed date.  A
    fact without digests is compared as a whole once.

    Changed dates are written to a new folder and published together with the
    new digests, so readers see the old or the new table, and rerunning after
    a stop yields the same table.
    """
    loaded_at = _now()
    loaded = store.published_version(spark, root, grain) is not None
    now, dates = changes.input_digests(
        sources, config, store.read_inputs(spark, root, grain, changes.INPUT_SCHEMAS) if loaded else None)
    inputs = store.save_inputs(now, root, grain)
    eligible = None if dates is None else eligible_runs(
        created_between(sources.test_runs, min(dates, default=None), max(dates, default=None)), sources.test_executions, config
    ).where(F.col("exe_date").isin(dates))
    new = store.conform_fact(build_fact(sources, grain, config, eligible=eligible, with_rank=False), grain, None)
    if not loaded:
        result = store.write_snapshot(new.withColumn("last_updated", F.lit(loaded_at)), root, grain, inputs=inputs)
        written, details = result.rows_written, f"first load, snapshot {result.version}"
    else:
        old = store.read_fact(spark, root, grain)
        compared = None if dates == [] else checkpointed(
            _compare_rows(new, old if dates is None else old.where(F.col("exe_date").isin(dates))))
        changed = [] if compared is None else [  # one value per day at most
            r["exe_date"] for r in compared.where(F.col("is_new") != F.col("is_old")).select("exe_date").distinct().collect()]
        if changed:
            rows = compared.where(F.col("is_new") & F.col("exe_date").isin(changed)).drop("is_new", "is_old")
            result = store.write_snapshot(
                rows.withColumn("last_updated", F.coalesce("last_updated", F.lit(loaded_at).cast("timestamp"))),
                root, grain, keep=store.parts_without(spark, root, grain, changed), inputs=inputs)
            written, details = result.rows_written, f"replaced {len(changed)} dates, snapshot {result.version}"
        else:
            store.publish_again(spark, root, grain, inputs)
            written, details = 0, "no changes"
        details += "; all dates compared" if dates is None else f"; {len(dates)} dates read"
    row = (store.TABLES[grain], _now(), written, "success", details)
    return RefreshResult("success", store.append_log(spark, root, [row]))


def latest_refresh(refresh_log: DataFrame) -> DataFrame:
    """Newest outcome per refresh type.

    Ties on the timestamp go to the larger row count, then the smaller status
    text; rows without a timestamp lose to any timestamped row.
    """
    w = Window.partitionBy("refresh_type").orderBy(
        F.col("refresh_timestamp").desc_nulls_last(),
        F.col("rows_processed").desc_nulls_last(),
        F.col("status").asc_nulls_last(),
    )
    return (
        refresh_log.where(F.col("refresh_type").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("refresh_type", "refresh_timestamp", "rows_processed", "status")
    )


def fact_freshness(test_fact: DataFrame, scenario_fact: DataFrame) -> DataFrame:
    """Row count, latest execution date and latest load time of each stored fact."""

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.max("exe_date").alias("latest_exe_date"),
            F.max("last_updated").alias("latest_load"),
        )

    return one(test_fact, "test_fact").unionByName(one(scenario_fact, "scenario_fact"))
