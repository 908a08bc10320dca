"""Physical-plan checks: filters reach the scan, no Python in the hot path, one distinct pass in the rollup."""

from __future__ import annotations

import re

import pytest

from runlens.config import DEFAULT_CONFIG
from runlens.operators.facts import build_fact, run_rollup
from runlens.operators.runs import eligible_runs
from runlens.plans.jobs import kpi_run_totals, stored_form_fact, stored_form_facts
from runlens.sources.load import load_sources


@pytest.fixture()
def long_plans(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_run_filters_are_pushed_to_the_parquet_scan(spark, sf_dir, long_plans):
    s = load_sources(spark, sf_dir)
    plan = _plan(eligible_runs(s.test_runs, s.test_executions, DEFAULT_CONFIG))
    assert "EqualTo(is_final_retry_group,true)" in plan
    assert "GreaterThanOrEqual(created_at,1735689600000)" in plan
    assert "EqualTo(trigger_by,auto-trigger)" in plan


def test_rollup_has_no_expand_and_no_python(spark, sf_dir):
    plan = _plan(run_rollup(load_sources(spark, sf_dir), "test", DEFAULT_CONFIG))
    assert "Expand" not in plan
    assert "EvalPython" not in plan


def test_fact_plan_stays_in_the_jvm(spark, sf_dir):
    df = build_fact(load_sources(spark, sf_dir), "test", DEFAULT_CONFIG)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    assert "EvalPython" not in plan and "InPandas" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_facets_read_each_fact_once(spark, sf_dir):
    from runlens.functions.lineage import checkpointed
    from runlens.operators.facets import cross_filtered_facets
    from runlens.operators.filters import DashboardFilter

    test, scenario = (checkpointed(f) for f in stored_form_facts(spark, sf_dir))
    flt = DashboardFilter.default_window(DEFAULT_CONFIG, automation_lob=("Checkout",))
    df = cross_filtered_facets(test, scenario, flt, DEFAULT_CONFIG)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert final.count("Scan ExistingRDD") == 2
    assert final.count("Generate inline") == 2


def test_tickets_spread_and_runs_are_scanned_once_per_branch(spark, sf_dir, long_plans):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(stored_form_fact(spark, sf_dir, "test"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"hashpartitioning\(cast\(_key#\d+ as struct<spread:boolean,ticket:string>\)", plan)
    assert "collect_list" not in plan
    assert plan.count("test_runs.parquet]") == 2


def test_report_window_reaches_the_scan_of_the_runs(spark, sf_dir, long_plans):
    plan = _plan(kpi_run_totals(spark, sf_dir))
    assert "GreaterThanOrEqual(created_at,1740787200000)" in plan  # 2025-03-01
    assert "LessThan(created_at,1743465600000)" in plan  # 2025-04-01
    assert "GreaterThanOrEqual(ingest_date,2025-03-27)" in plan
