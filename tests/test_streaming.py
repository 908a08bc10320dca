"""Streaming queries end in the same state as their batch counterparts, and resume without double counting."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import spark_rows
from runlens.config import DEFAULT_CONFIG
from runlens.functions.expressions import rate, trim_ws
from runlens.operators.facts import run_rollup
from runlens.operators.runs import eligible_runs
from runlens.sources.load import load_sources, read_table
from runlens.streaming import runs as S


def _same(a, b):
    assert Counter(spark_rows(a.select(*b.columns))) == Counter(spark_rows(b))


def test_streaming_rollup_equals_primary_batch_rollup_and_resumes(spark, sf_dir, scratch):
    got = S.streaming_run_rollup(spark, sf_dir, scratch, DEFAULT_CONFIG)
    want = run_rollup(load_sources(spark, sf_dir), "test", DEFAULT_CONFIG).where(
        F.col("method_type") == "primary").drop("run_uuids")
    _same(got, want)
    again = S.streaming_run_rollup(spark, sf_dir, scratch, DEFAULT_CONFIG)
    _same(again, want)


def test_streaming_daily_pass_rate_equals_batch(spark, sf_dir, scratch):
    got = S.streaming_daily_pass_rate(spark, sf_dir, scratch, DEFAULT_CONFIG)
    s = load_sources(spark, sf_dir)
    el = eligible_runs(s.test_runs, s.test_executions, DEFAULT_CONFIG)
    want = el.groupBy("exe_date", "app_platform").agg(
        F.count_distinct("run_id").cast("long").alias("runs"),
        F.count_distinct(F.when(F.col("result") == "PASSED", F.col("run_id"))).cast("long").alias("passed_runs"),
    ).withColumn("pass_rate", rate("passed_runs", "runs"))
    _same(got, want)


def test_streaming_dedup_publishes_each_run_once(spark, sf_dir, scratch):
    got = S.streaming_run_dedup(spark, sf_dir, scratch)
    raw = read_table(spark, sf_dir, "test_runs")
    want = raw.groupBy("run_id").agg(
        F.min("ingest_date").alias("first_ingest"), F.max("ingest_date").alias("last_ingest"),
        F.count(F.lit(1)).cast("long").alias("copies"))
    _same(got, want)
    emitted = spark.read.parquet(S.target(scratch, "run_first_seen").table)
    assert emitted.count() == emitted.select("run_id").distinct().count() == want.count()


def test_streaming_ticket_first_seen_equals_batch(spark, sf_dir, scratch):
    got = S.streaming_ticket_first_seen(spark, sf_dir, scratch)
    raw = read_table(spark, sf_dir, "test_runs").withColumn("ticket", F.upper(trim_ws("ticket_id")))
    rows = raw.where(F.col("ticket").isNotNull() & (F.col("ticket") != ""))
    first = rows.where(F.col("created_at").isNotNull()).groupBy("ticket").agg(F.min("created_at").alias("c"))
    at_first = rows.alias("r").join(
        first.alias("f"), (F.col("r.ticket") == F.col("f.ticket")) & (F.col("r.created_at") == F.col("f.c"))
    )
    first_run = at_first.groupBy(F.col("f.ticket").alias("ticket")).agg(
        F.min("r.run_id").alias("first_run_id"), F.min("f.c").alias("c"))
    want = rows.groupBy("ticket").agg(F.count_distinct("run_id").cast("long").alias("runs")).join(
        first_run, "ticket", "left").select(
        "ticket", F.timestamp_millis("c").alias("first_seen"), "first_run_id", "runs")
    _same(got, want)


def test_streaming_rollup_survives_a_failed_publication_and_counts_late_runs(spark, sf_dir, scratch, monkeypatch):
    src = f"{scratch}/sources"
    runs = read_table(spark, sf_dir, "test_runs")
    # Three arrivals by ingest day; later ones carry late runs for earlier execution days.
    for lo, hi in (("0000", "2025-02-15"), ("2025-02-16", "2025-03-20"), ("2025-03-21", "9999")):
        part = runs.where((F.col("ingest_date") >= lo) & (F.col("ingest_date") <= hi))
        part.coalesce(1).write.mode("append").parquet(f"{src}/test_runs.parquet")
    nulls = runs.where(F.col("ingest_date").isNull())
    nulls.coalesce(1).write.mode("append").parquet(f"{src}/test_runs.parquet")
    for name in ("test_executions", "method_catalog"):
        read_table(spark, sf_dir, name).write.parquet(f"{src}/{name}.parquet")
    publish, stopped = S.publish_batch, []

    def fail_once(batch, batch_id, table):
        """Made-up outage: half of the second batch is written when the job stops."""
        if batch_id == 1 and not stopped:
            stopped.append(batch_id)
            publish(batch.where(F.xxhash64("test_case") > 0), batch_id, table)
            raise OSError("storage unavailable")
        publish(batch, batch_id, table)

    monkeypatch.setattr(S, "publish_batch", fail_once)
    with pytest.raises(StreamingQueryException):
        S.streaming_run_rollup(spark, src, f"{scratch}/store", DEFAULT_CONFIG, max_files_per_trigger=1)
    got = S.streaming_run_rollup(spark, src, f"{scratch}/store", DEFAULT_CONFIG, max_files_per_trigger=1)
    offsets = os.path.join(S.target(f"{scratch}/store", "run_rollup").checkpoint, "offsets")
    batches = len([f for f in os.listdir(offsets) if f.isdigit()])
    want = run_rollup(load_sources(spark, sf_dir), "test", DEFAULT_CONFIG).where(
        F.col("method_type") == "primary").drop("run_uuids")
    _same(got, want)
    assert batches >= 3
    table = S.target(f"{scratch}/store", "run_rollup").table
    S.merge_updates(spark, table, got.schema, S.ROLLUP_KEYS)
    assert spark.read.parquet(f"{table}/merges").count() == 1
    _same(S.read_published(spark, table, got.schema, S.ROLLUP_KEYS), want)
