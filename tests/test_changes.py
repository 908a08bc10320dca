"""A refresh rebuilds only the dates whose inputs changed, and ends as a full rebuild would."""

from __future__ import annotations

import dataclasses
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from runlens.config import DEFAULT_CONFIG
from runlens.operators.facts import build_fact
from runlens.operators.runs import eligible_runs
from runlens.plans import changes, jobs, refresh, store
from runlens.sources.load import load_sources
from runlens.sources.schemas import TEST_RUNS


def _same_as_full(spark, sources, root, grain="test") -> bool:
    stored = store.read_fact(spark, root, grain).drop("last_updated")
    full = store.conform_fact(build_fact(sources, grain, DEFAULT_CONFIG, with_rank=False), grain, None)
    return Counter(spark_rows(stored)) == Counter(spark_rows(full))


def _refresh(spark, sources, root, grain="test") -> str:
    return refresh.incremental_refresh(spark, sources, root, DEFAULT_CONFIG, grain).log.first()["details"]


def test_only_dates_with_changed_inputs_are_read(spark, scratch):
    now = load_sources(spark, data_dir("sf0.001"))
    assert _refresh(spark, now, scratch).startswith("first load")
    assert _refresh(spark, now, scratch) == "no changes; 0 dates read"
    reported = now.method_catalog.where("lob = 'Checkout'").select(F.col("automation_name").alias("test_method"))
    run = eligible_runs(now.test_runs, now.test_executions, DEFAULT_CONFIG).join(
        reported, "test_method", "left_semi").orderBy("run_id").first()
    late = spark.createDataFrame([tuple("late" if name == "run_id" else run[name] for name in now.test_runs.columns)], TEST_RUNS)
    now = dataclasses.replace(now, test_runs=now.test_runs.unionByName(late))
    details = _refresh(spark, now, scratch)
    assert details.startswith("replaced 1 dates") and details.endswith("1 dates read") and _same_as_full(spark, now, scratch)

    ticket = store.read_fact(spark, scratch, "test").where("issue_key is not null").groupBy("issue_key").agg(
        F.count_distinct("exe_date").alias("days")).orderBy("days", "issue_key").first()
    issues = now.issues.withColumn("status", F.when(F.col("issue_key") == ticket["issue_key"], "Moved").otherwise(F.col("status")))
    now = dataclasses.replace(now, issues=issues)
    details = _refresh(spark, now, scratch)
    assert details.startswith(f"replaced {ticket['days']} dates") and _same_as_full(spark, now, scratch)

    holidays = now.holidays.union(spark.createDataFrame([(run["exe_date"].isoformat(),)], "holiday_date string"))
    now = dataclasses.replace(now, holidays=holidays)
    details = _refresh(spark, now, scratch)
    assert details.startswith("replaced 1 dates") and _same_as_full(spark, now, scratch)


def test_catalog_and_exclusion_changes_reach_their_runs(spark, scratch):
    now = load_sources(spark, data_dir("sf0.001"))
    _refresh(spark, now, scratch, "scenario")
    rare = eligible_runs(now.test_runs, now.test_executions, DEFAULT_CONFIG).groupBy("test_method").agg(
        F.count_distinct("exe_date").alias("days")).where("test_method is not null").orderBy("days", "test_method").first()
    entry = spark.createDataFrame([(rare["test_method"], "A new scenario", "Payments")], "automation_name string, scenario_name string, lob string")
    now = dataclasses.replace(now, method_catalog=now.method_catalog.unionByName(entry))
    details = _refresh(spark, now, scratch, "scenario")
    assert details.endswith(f"{rare['days']} dates read") and _same_as_full(spark, now, scratch, "scenario")
    now = dataclasses.replace(now, excluded_methods=now.excluded_methods.union(spark.createDataFrame([(None,)], "test_method string")))
    _refresh(spark, now, scratch, "scenario")
    assert store.read_fact(spark, scratch, "scenario").count() == 0


def test_runs_without_a_ticket_are_spread(spark):
    runs = spark.range(50).select(F.col("id").cast("string").alias("run_id"), F.lit(None).cast("string").alias("ticket_id"))
    assert runs.select(changes.lookup_key(F.col("ticket_id"))).distinct().count() == 50


def test_failed_first_load_is_reported(spark, scratch, monkeypatch):
    config = dataclasses.replace(DEFAULT_CONFIG, store_root=scratch)
    good = load_sources(spark, data_dir("sf0.001"))
    # Made-up outage of one source table.
    broken = dataclasses.replace(good, issues=good.issues.where(F.raise_error(F.lit("no issues")).isNull()))
    monkeypatch.setattr(jobs, "_sources", lambda *args: broken)
    with pytest.raises(RuntimeError, match="could not be loaded"):
        jobs.release_readiness(spark, data_dir("sf0.001"), config)
    details = {row["details"] for row in store.read_refresh_log(spark, scratch).collect()}
    assert all(text.startswith("failed refresh") for text in details) and details
