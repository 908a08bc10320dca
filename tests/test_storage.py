"""Snapshots, publication, the refresh log and incremental refresh."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from compare import spark_rows
from runlens.config import DEFAULT_CONFIG
from runlens.operators.facts import build_fact
from runlens.operators.filters import DashboardFilter
from runlens.plans import changes, jobs, refresh, store
from runlens.sources.load import load_sources
from runlens.sources.schemas import TEST_RUNS, stored_fact_schema


def test_read_before_first_load_is_empty_and_typed(spark, scratch):
    df = store.read_fact(spark, scratch, "test")
    assert df.count() == 0
    assert df.schema == stored_fact_schema("test")


def test_snapshot_round_trip_keeps_duplicates(spark, scratch):
    rows = spark.createDataFrame(
        [(dt.date(2025, 3, 1), "1.10000", "t", "Checkout", 3), (dt.date(2025, 3, 1), "1.10000", "t", "Checkout", 3),
         (dt.date(2025, 3, 2), "1.10001", None, None, 1)],
        "exe_date date, build_version string, test_case string, automation_lob string, no_of_runs bigint",
    )
    loaded = dt.datetime(2025, 3, 31, 12, tzinfo=dt.timezone.utc)
    result = store.write_snapshot(store.conform_fact(rows, "test", loaded), scratch, "test")
    back = store.read_fact(spark, scratch, "test")
    assert result.rows_written == 3
    assert back.count() == 3
    assert back.schema == stored_fact_schema("test")
    assert Counter(spark_rows(back.select("exe_date", "no_of_runs", "issue_id"))) == Counter(
        {(dt.date(2025, 3, 1), 3, None): 2, (dt.date(2025, 3, 2), 1, None): 1}
    )


def test_failed_refresh_keeps_previous_snapshot_and_is_logged(spark, sf_dir, scratch):
    good = load_sources(spark, sf_dir)
    first = refresh.refresh_facts(spark, good, scratch, DEFAULT_CONFIG)
    assert first.outcome == "success"
    before = store.read_fact(spark, scratch, "test").drop("last_updated")
    # Made-up outage: the change log cannot be read while the test fact is rebuilt.
    broken = dataclasses.replace(
        good, issue_changelog=good.issue_changelog.where(F.raise_error(F.lit("changelog unavailable")).isNull())
    )
    second = refresh.refresh_facts(spark, broken, scratch, DEFAULT_CONFIG)
    assert second.outcome == "failed"
    statuses = [r["status"] for r in second.log.collect()]
    assert all(s.startswith("error: ") for s in statuses)
    after = store.read_fact(spark, scratch, "test").drop("last_updated")
    assert Counter(spark_rows(after)) == Counter(spark_rows(before))
    log = store.read_refresh_log(spark, scratch)
    assert log.count() == 4
    latest = {r["refresh_type"]: r for r in refresh.latest_refresh(log).collect()}
    assert set(latest) == {"test_fact", "scenario_fact"}
    assert all(r["status"].startswith("error") for r in latest.values())


def test_refresh_twice_publishes_the_same_rows(spark, sf_dir, scratch):
    s = load_sources(spark, sf_dir)
    refresh.refresh_facts(spark, s, scratch, DEFAULT_CONFIG, grains=("scenario",))
    a = spark_rows(store.read_fact(spark, scratch, "scenario").drop("last_updated"))
    refresh.refresh_facts(spark, s, scratch, DEFAULT_CONFIG, grains=("scenario",))
    b = spark_rows(store.read_fact(spark, scratch, "scenario").drop("last_updated"))
    assert Counter(a) == Counter(b)


def test_latest_refresh_tie_breaks(spark):
    t = dt.datetime(2025, 3, 31, 1)
    log = spark.createDataFrame(
        [("test_fact", t, 5, "success", ""), ("test_fact", t, 9, "success", ""), ("test_fact", None, 99, "x", ""),
         ("scenario_fact", t, 3, "error: b", ""), ("scenario_fact", t, 3, "error: a", ""),
         ("other", None, 1, "success", ""), (None, t, 1, "success", "")],
        store.REFRESH_LOG,
    )
    got = {r["refresh_type"]: (r["rows_processed"], r["status"]) for r in refresh.latest_refresh(log).collect()}
    assert got == {"test_fact": (9, "success"), "scenario_fact": (3, "error: a"), "other": (1, "success")}


def test_incremental_refresh_equals_full_rebuild(spark, sf_dir, scratch):
    current = load_sources(spark, sf_dir)
    cutoff = (DEFAULT_CONFIG.as_of - dt.timedelta(days=10)).isoformat()
    # An older state of the sources: runs ingested in the last ten days had not arrived yet.
    older = dataclasses.replace(current, test_runs=current.test_runs.where(F.col("ingest_date") <= F.lit(cutoff)))
    refresh.refresh_facts(spark, older, scratch, DEFAULT_CONFIG, grains=("test",))
    stored_before = store.read_fact(spark, scratch, "test")
    old_stamp = stored_before.agg(F.max("last_updated")).first()[0]
    result = refresh.incremental_refresh(spark, current, scratch, DEFAULT_CONFIG)
    assert result.outcome == "success"
    after = store.read_fact(spark, scratch, "test")
    want = store.conform_fact(build_fact(current, "test", DEFAULT_CONFIG), "test", None)
    assert Counter(spark_rows(after.drop("last_updated"))) == Counter(spark_rows(want))
    # Untouched dates keep their load time; at least one date was replaced.
    stamps = {r[0] for r in after.select("last_updated").distinct().collect()}
    assert old_stamp in stamps and len(stamps) == 2
    # Rerunning with unchanged sources changes nothing.
    refresh.incremental_refresh(spark, current, scratch, DEFAULT_CONFIG)
    again = store.read_fact(spark, scratch, "test")
    assert Counter(spark_rows(again)) == Counter(spark_rows(after))


def test_incremental_refresh_stamps_only_changed_rows(spark, sf_dir, scratch, monkeypatch):
    columns = "exe_date date, test_case string, no_of_runs bigint"
    d1, d2, d3 = (dt.date(2025, 3, d) for d in (1, 2, 3))
    states = iter([
        [(d1, "a", 1), (d1, "b", 1), (d1, "b", 1), (d2, "c", 1), (d3, "gone", 1)],
        [(d1, "a", 2), (d1, "b", 1), (d1, "b", 1), (d1, "b", 1), (d2, "c", 1)],
    ])
    monkeypatch.setattr(refresh, "build_fact", lambda *args, **kwargs: spark.createDataFrame(next(states), columns))
    monkeypatch.setattr(changes, "input_digests", lambda *args: ({}, None))
    monkeypatch.setattr(changes, "INPUT_SCHEMAS", {})
    refresh.incremental_refresh(spark, None, scratch)
    first = store.read_fact(spark, scratch, "test").agg(F.max("last_updated")).first()[0]
    refresh.incremental_refresh(spark, None, scratch)
    after = store.read_fact(spark, scratch, "test").select(
        "exe_date", "test_case", "no_of_runs", F.col("last_updated") == F.lit(first))
    assert Counter(map(tuple, after.collect())) == Counter(
        {(d1, "a", 2, False): 1, (d1, "b", 1, True): 2, (d1, "b", 1, False): 1, (d2, "c", 1, True): 1})


def test_reports_and_freshness_read_the_published_facts(spark, sf_dir, scratch):
    config = dataclasses.replace(DEFAULT_CONFIG, store_root=scratch)
    refreshed = jobs.fact_freshness(spark, sf_dir, config).collect()
    for row, grain in zip(refreshed, ("test", "scenario")):
        fact = store.read_fact(spark, scratch, grain)
        assert (row["table_name"], row["row_count"]) == (store.TABLES[grain], fact.count())
        assert row["latest_exe_date"] == fact.agg(F.max("exe_date")).first()[0] and row["latest_load"] is not None
    flt = DashboardFilter.default_window(DEFAULT_CONFIG, automation_lob=("Checkout",))
    for job in (jobs.dashboard, jobs.kpi_summary):
        stored, built = (Counter(spark_rows(job(spark, sf_dir, c, flt))) for c in (config, DEFAULT_CONFIG))
        assert stored == built
    files = jobs.kpi_run_totals(spark, sf_dir, config).inputFiles()
    assert files and all(scratch in f for f in files)
    empty = refresh.fact_freshness(*(store.read_fact(spark, f"{scratch}/none", g) for g in ("test", "scenario")))
    assert [tuple(r) for r in empty.collect()] == [("test_fact", 0, None, None), ("scenario_fact", 0, None, None)]


def test_invalid_runs_are_quarantined_with_reason(spark, scratch):
    def run(**values):
        return tuple({"run_id": "r", "execution_id": "e", "created_at": 1, "ingest_date": "2025-03-01", **values}.get(
            f.name, False if f.name == "is_final_retry_group" else None) for f in TEST_RUNS.fields)

    rows = [run(), run(run_id=None), run(execution_id=None), run(created_at=None), run(ingest_date=None),
            run(ingest_date="2025-02-30"), run(run_id=None, ingest_date="x")]
    spark.createDataFrame(rows, TEST_RUNS).write.parquet(f"{scratch}/test_runs.parquet")
    assert jobs.validated_test_runs(spark, scratch).count() == 1
    root = store.default_store_root(spark, scratch)
    reasons = spark.read.parquet(f"{root}/quarantine/test_runs/*").groupBy("reject_reason").count().collect()
    assert {tuple(r) for r in reasons} == {
        ("missing_run_id", 2), ("missing_execution_id", 1), ("missing_created_at", 1), ("missing_ingest_date", 1),
        ("bad_ingest_date", 1)}
    assert "valid=1 quarantined=6" in store.read_refresh_log(spark, root).first()["details"]
