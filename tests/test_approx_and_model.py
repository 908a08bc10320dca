"""Approximate tiles against exact brute force, and the triage model against its hold-out law."""

from __future__ import annotations

from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG
from runlens.operators import approx
from runlens.operators.filters import DashboardFilter, apply_filter
from runlens.operators.reports import breakdown
from runlens.operators.runs import eligible_runs
from runlens.operators.triage import predict_triage, train_triage_model, triage_training_rows
from runlens.plans.jobs import stored_form_facts
from runlens.sources.load import load_sources


def test_distinct_tests_by_lob_within_tolerance(spark, sf_dir):
    test_fact, _ = stored_form_facts(spark, sf_dir)
    got = {r[0]: r[1] for r in approx.approx_distinct_tests_by_lob(test_fact).collect()}
    exact = {r[0]: r[1] for r in test_fact.where(F.col("automation_lob").isNotNull()).groupBy(
        "automation_lob").agg(F.count_distinct("test_case")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_distinct_runs_by_build_within_tolerance(spark, sf_dir):
    runs = load_sources(spark, sf_dir).test_runs
    got = {r[0]: r[1] for r in approx.approx_distinct_runs_by_build(runs).collect()}
    exact = {r[0]: r[1] for r in runs.groupBy("build_version").agg(F.count_distinct("run_id")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.03 * n for k, n in exact.items())


def test_quantiles_respect_rank_bound(spark, sf_dir):
    test_fact, _ = stored_form_facts(spark, sf_dir)
    rows = apply_filter(test_fact, DashboardFilter.default_window(DEFAULT_CONFIG), "test", DEFAULT_CONFIG)
    rates = sorted(r[0] for r in breakdown(rows, "test_case").select("pass_rate").collect())
    n = len(rates)
    for r in approx.approx_pass_rate_quantiles(rows).collect():
        ranks = [i + 1 for i, v in enumerate(rates) if v == r["pass_rate"]]
        assert any(abs(k / n - r["quantile"]) <= 0.01 for k in ranks) or any(
            abs(k / n - r["quantile"]) <= 1 / n + 0.01 for k in ranks)


def test_top_failing_tests_are_the_top(spark, sf_dir):
    s = load_sources(spark, sf_dir)
    el = eligible_runs(s.test_runs, s.test_executions, DEFAULT_CONFIG)
    exact = {r[0]: r[1] for r in el.where((F.col("result") == "FAILED") & F.col("test_method").isNotNull())
             .groupBy("test_method").agg(F.count_distinct("run_id")).collect()}
    top = approx.approx_top_failing_tests(el).collect()
    assert len(top) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[len(top) - 1]
    listed = {r["test_method"] for r in top}
    assert all(m in listed for m, c in exact.items() if c > 1.02 * twentieth)
    assert all(exact[r["test_method"]] >= 0.98 * twentieth for r in top)
    assert [r["pos"] for r in top] == list(range(1, len(top) + 1))


def test_triage_model_beats_the_majority_label(spark, sf_dir, scratch):
    s = load_sources(spark, sf_dir)
    rows = triage_training_rows(eligible_runs(s.test_runs, s.test_executions, DEFAULT_CONFIG))
    trained = train_triage_model(rows, model_path=f"{scratch}/model")
    assert trained.holdout_accuracy >= trained.majority_share
    preds = predict_triage(trained.model, rows)
    unlabelled = rows.where(F.col("label_text").isNull()).select("run_id").distinct().count()
    assert preds.count() == unlabelled
    assert preds.where(~F.col("predicted").isin("INFRA", "INFRA_DL", "TC")).count() == 0
    assert preds.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
