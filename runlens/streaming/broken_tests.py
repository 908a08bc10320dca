"""Alerts on tests that have only failed since their last pass, as runs arrive.

The state of a test on an app platform is its last pass and the failures after
it.  A later pass never makes an earlier failure count again, so older failures
are forgotten for good, and the state comes out the same in whatever order runs
arrive, however late or often.  It is as large as the current broken spell.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.operators.runs import eligible_runs
from runlens.sources.load import read_table
from runlens.streaming.runs import publish_stream, read_published, run_stream, target

KEYS = ["test_method", "app_platform"]
SPELL = ("test_method string, app_platform string, last_passed bigint, first_failed bigint, last_failed bigint, "
         "failed_runs bigint, alert string")
STATE = "last_passed bigint, failed_at array<bigint>, failed_run array<string>"

BROKE, RECOVERED = "broke", "recovered"


def follow_spell(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring one test's broken spell up to date with newly arrived rows, and say whether it began or ended."""
    last_passed, *failed = state.get if state.exists else (None, [], [])
    failures = set(zip(*failed))
    was_broken = bool(failures)
    for frame in frames:
        passes = frame.loc[frame["result"] == "PASSED", "created_at"]
        if len(passes):
            last_passed = max(int(passes.max()), int(passes.max()) if last_passed is None else last_passed)
        failing = frame[frame["result"] == "FAILED"]
        failures.update(zip(failing["created_at"].tolist(), failing["run_id"].tolist()))
        if last_passed is not None:
            failures = {(at, run) for at, run in failures if at > last_passed}
    times, runs = [at for at, _ in failures], [run for _, run in failures]
    state.update((last_passed, times, runs))
    alert = None if bool(failures) == was_broken else BROKE if failures else RECOVERED
    spell = (*key, last_passed, min(times, default=None), max(times, default=None), len(set(runs)), alert)
    yield pd.DataFrame([spell], columns=[*KEYS, "last_passed", "first_failed", "last_failed", "failed_runs", "alert"],
                       dtype=object)


def _spells(spark: SparkSession, source_dir: str, config: ReportConfig, max_files_per_trigger: int | None) -> DataFrame:
    runs = run_stream(spark, source_dir, max_files_per_trigger)
    results = eligible_runs(runs, read_table(spark, source_dir, "test_executions"), config).where(
        F.col("test_method").isNotNull() & F.col("result").isin("PASSED", "FAILED"))
    return results.select(*KEYS, "result", "created_at", "run_id").groupBy(*KEYS).applyInPandasWithState(
        follow_spell, SPELL, STATE, "update", GroupStateTimeout.NoTimeout)


def streaming_broken_tests(spark: SparkSession, source_dir: str, root: str, config: ReportConfig = DEFAULT_CONFIG,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Tests that are broken now, with their last pass, and the span and number of runs that failed since."""
    spells = _spells(spark, source_dir, config, max_files_per_trigger)
    tgt = target(root, "broken_tests")
    publish_stream(spells, KEYS, tgt, f"broken_tests_{abs(hash(tgt.table))}")
    return read_published(spark, tgt.table, spells.schema, KEYS).where(F.col("failed_runs") > 0).select(
        *KEYS,
        F.timestamp_millis("last_passed").alias("last_passed_at"),
        F.timestamp_millis("first_failed").alias("broken_since"),
        F.timestamp_millis("last_failed").alias("last_failed_at"),
        "failed_runs",
    )


def broken_test_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every time a test broke or recovered, by the batch of runs that showed it."""
    updates = spark.read.parquet(f"{target(root, 'broken_tests').table}/updates")
    # A batch that was stopped and repeated has written some of its rows twice.
    return updates.where(F.col("alert").isNotNull()).groupBy("batch_id", *KEYS, "alert").agg(
        F.max("written_at").alias("written_at"))
