"""Broken spells come out the same in any order of arrival, and each break and recovery is told once."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from runlens.operators.history_sql import BROKEN_TESTS_SQL
from runlens.sources.load import read_table
from runlens.streaming import runs
from runlens.streaming.broken_tests import BROKE, RECOVERED, broken_test_alerts, streaming_broken_tests


def _arrive(spark, sf_dir, folder, rows):
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/test_runs.parquet")


def test_broken_tests_do_not_depend_on_the_order_of_arrival(spark, duck, sf_dir, scratch, monkeypatch):
    monkeypatch.setattr(runs, "MERGE_EVERY", 2)
    source = f"{scratch}/sources"
    read_table(spark, sf_dir, "test_executions").write.parquet(f"{source}/test_executions.parquet")
    every = read_table(spark, sf_dir, "test_runs")
    part = F.pmod(F.xxhash64("run_id"), F.lit(4))
    for i in range(4):
        _arrive(spark, sf_dir, source, every.where(part == i))
    _arrive(spark, sf_dir, source, every.where(part == 1))
    got = streaming_broken_tests(spark, source, f"{scratch}/store", max_files_per_trigger=1)
    assert_same_rows(got, duck, BROKEN_TESTS_SQL)
    table = runs.target(f"{scratch}/store", "broken_tests").table
    assert spark.read.parquet(f"{table}/merges").count() >= 1


def test_a_late_pass_ends_a_broken_spell(spark, sf_dir, scratch):
    source, store = f"{scratch}/sources", f"{scratch}/store"
    read_table(spark, sf_dir, "test_executions").write.parquet(f"{source}/test_executions.parquet")
    every = read_table(spark, sf_dir, "test_runs")
    broken = streaming_broken_tests(spark, sf_dir, f"{scratch}/first").orderBy("test_method", "app_platform").first()
    own = every.where((F.col("test_method") == broken["test_method"]) & (F.col("result") == "FAILED"))
    _arrive(spark, sf_dir, source, own)
    before = streaming_broken_tests(spark, source, store)
    platforms = before.count()
    assert platforms and before.where("last_passed_at IS NULL").count() == platforms
    # Made-up passes at the instants of the failures.
    _arrive(spark, sf_dir, source, own.withColumn("result", F.lit("PASSED")))
    assert streaming_broken_tests(spark, source, store).count() == 0
    assert streaming_broken_tests(spark, source, store).count() == 0
    told = Counter(row[0] for row in spark_rows(broken_test_alerts(spark, store).select("alert")))
    assert told == {BROKE: platforms, RECOVERED: platforms}
