"""Triage latency, retries, missing runs, restated days and failure risk on small inputs with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runlens.functions.graph import connected_components
from runlens.operators import audits, history, risk
from runlens.plans import jobs
from runlens.sources.load import load_sources
from runlens.sources.schemas import ISSUE_CHANGELOG, ISSUES, RUN_RETRIES, TEST_RUNS

DAY = 86_400_000
UTC = dt.timezone.utc


def run(run_id, day, result="FAILED", method="test_pay", ticket=None, ingest="2025-03-01"):
    values = {"run_id": run_id, "created_at": day * DAY, "result": result, "test_method": method,
              "ticket_id": ticket, "ingest_date": ingest}
    return tuple(values.get(f.name) for f in TEST_RUNS.fields)


def issue(issue_id, key, resolved_day=None):
    resolved = None if resolved_day is None else dt.datetime.fromtimestamp(resolved_day * 86_400, UTC)
    return (issue_id, key, 1, "Bug", "Closed", "P1", dt.datetime(1970, 1, 1, tzinfo=UTC), resolved, [])


def test_spellings_and_renames_of_a_ticket_are_one_ticket(spark):
    runs = spark.createDataFrame([
        run("a", 1), run("b", 3, ticket=" app-2 "), run("c", 9, ticket="OLD-7"), run("d", 4, method=None, ticket="typo"),
        run("e", 0, result="PASSED"), run("f", 2, ticket=" "),
    ], TEST_RUNS)
    changes = spark.createDataFrame([(2, "Key", "OLD-7", None)], ISSUE_CHANGELOG)
    issues = spark.createDataFrame([issue(2, "APP-2")], ISSUES)
    rows = history.time_to_triage(runs, changes, issues).select("issue_id", "ticket", "days_to_triage").collect()
    assert sorted(map(tuple, rows), key=str) == [(2, "APP-2", 2), (None, "TYPO", 0)]


def test_only_failures_after_the_resolution_reopen_a_ticket(spark):
    runs = spark.createDataFrame([
        run("a", 1, ticket="APP-2"), run("b", 9, ticket="app-2"), run("b", 9, ticket="app-2"), run("c", 8, ticket="APP-3"),
    ], TEST_RUNS)
    issues = spark.createDataFrame([issue(2, "APP-2", 5), issue(3, "APP-3")], ISSUES)
    found = history.recurring_closed_tickets(runs, spark.createDataFrame([], ISSUE_CHANGELOG), issues).collect()
    assert [(r.issue_id, r.failed_runs, r.tests, r.days_to_recur) for r in found] == [(2, 1, 1, 4)]


def test_a_long_retry_chain_is_one_chain(spark):
    n = 60
    runs = [run(f"r{i:03}", i, method=f"test_{i}") for i in range(n - 1)] + [run(f"r{n - 1:03}", n, "PASSED")]
    links = [(f"r{i + 1:03}", f"r{i:03}") for i in range(n - 1)]
    odd = [("r001", "r001"), ("r001", "gone"), (None, "r001"), links[0]]
    found = history.retry_recovery(spark.createDataFrame(runs, TEST_RUNS), spark.createDataFrame(links + odd, RUN_RETRIES))
    assert [tuple(r) for r in found.collect()] == [("test_0", 1, n, n, 1, 1, 100.0)]


def test_retry_chains_are_followed_by_numbers(spark, monkeypatch):
    """Every round shuffles all links, so they hold no run ids."""
    followed = []
    monkeypatch.setattr(history, "connected_components", lambda edges: followed.append(edges) or connected_components(edges))
    history.retry_recovery(spark.createDataFrame([], TEST_RUNS), spark.createDataFrame([], RUN_RETRIES))
    assert {kind for _, kind in followed[0].dtypes} == {"bigint"}


def test_every_run_row_has_one_outcome_and_reported_ones_are_in_the_fact(spark, sf_dir):
    outcomes = audits.run_outcomes(load_sources(spark, sf_dir))
    assert outcomes.count() == load_sources(spark, sf_dir).test_runs.count()
    reported = {r.run_id for r in outcomes.where("reason = 'reported'").select("run_id").distinct().collect()}
    listed = jobs.build_test_fact(spark, sf_dir).select(F.explode(F.split("run_uuids", ", ")).alias("id")).distinct()
    assert reported == {r.id for r in listed.collect()}


def test_repeated_fact_rows_cancel_out_one_by_one(spark):
    schema = "exe_date date, automation_lob string, no_of_runs long, no_of_passed_runs long, bug_id string"
    day = dt.date(2025, 3, 1)
    before = spark.createDataFrame([(day, "Pay", 2, 1, None)] * 3 + [(day, "Map", 1, 1, None)], schema)
    after = spark.createDataFrame([(day, "Pay", 2, 1, None), (day, "Pay", 4, 2, "B"), (day, "Map", 1, 1, None)], schema)
    assert [tuple(r) for r in history.restated_results(before, after).collect()] == [(day, "Pay", 6, 6, 3, 3, 2, 1)]
    assert history.restated_results(after, after).count() == 0


def test_ranking_quality_equals_all_comparisons(spark):
    risks = [("a", None, 0.1), ("b", "X", 0.4), ("c", "X", 0.4), ("d", "X", 0.9)]
    tried = [("a", None, 0), ("a", None, 1), ("b", "X", 1), ("c", "X", 0), ("d", "X", 1), ("d", "X", 0), ("new", "X", 1)]
    known = {(m, p): r for m, p, r in risks}
    scores = [(known[m, p], failed) for m, p, failed in tried if (m, p) in known]
    pairs = [(f > p) + (f == p) / 2 for f, x in scores if x for p, y in scores if not y]
    failed, quality = risk.ranking_quality(
        spark.createDataFrame(risks, "test_method string, app_platform string, risk double"),
        spark.createDataFrame(tried, "test_method string, app_platform string, failed long"))
    assert failed == 3 and quality == pytest.approx(sum(pairs) / len(pairs))


def test_failure_risk_ranks_every_test_once_and_held_out_failures_high(spark, sf_dir):
    rows = jobs.failure_risk(spark, sf_dir).collect()
    order = sorted(rows, key=lambda r: (-r.risk, r.test_method, r.app_platform or ""))
    assert [r.pos for r in order] == list(range(1, len(rows) + 1))
    assert all(0 <= r.risk <= 1 for r in rows)
    finished = risk.finished_runs(jobs.eligible_runs(spark, sf_dir))
    assert len(rows) == finished.select(*risk.PAIR).distinct().count()
    assert risk.hold_out_quality(finished, dt.date(2025, 3, 25))[1] > 0.55
