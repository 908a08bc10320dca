"""The rollup stays exact when one group holds a third of all runs, with repeats and NULL keys.

All runs here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from runlens.config import DEFAULT_CONFIG
from runlens.operators.runs import catalog_branches, eligible_runs, rollup_runs
from runlens.sources.schemas import CASE_CATALOG, FEATURE_CATALOG, METHOD_CATALOG, TEST_EXECUTIONS, TEST_RUNS

DAY = 86_400_000
BASE = int((dt.datetime(2025, 3, 29, tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
           .total_seconds()) * 1000


def _run(i, method, result="PASSED", l1="", triaged="", ticket=None, ingest="2025-03-29", day=0):
    return (f"r{i}", "e1", BASE + day * DAY + i, ingest, "5.1.10002.0", method, "android_core_release_e2e",
            "android", "shopper", "14", "appium", "release", "completed", result, l1, triaged, "none", ticket, True)


def test_rollup_with_a_hot_group_matches_brute_force(spark):
    rows = []
    for i in range(3000):  # the hot group: a third of all rows
        rows.append(_run(i, "test_hot"))
    for i in range(3000, 9000):
        rows.append(_run(i, f"test_{i % 50}", result="FAILED" if i % 3 else "PASSED", l1="TC" if i % 4 else "infra",
                         triaged="infra" if i % 5 == 0 else "", ticket=None if i % 7 else f"BUG-{i % 9}",
                         day=i % 3))
    rows += rows[:200]  # exact repeats
    rows += [_run(i, "test_hot", ingest="2025-03-30") for i in range(100)]  # re-ingested copies
    rows.append(_run(99999, None))  # a run without a method
    runs = spark.createDataFrame(rows, TEST_RUNS)
    executions = spark.createDataFrame([("e1", "completed", "auto-trigger")], TEST_EXECUTIONS)
    catalog = spark.createDataFrame([("test_hot", "s_hot", "Checkout"), ("test_1 ", "s1", "Payments")], METHOD_CATALOG)
    cases = spark.createDataFrame([("test_2", "ANDROID", "s2")], CASE_CATALOG)
    features = spark.createDataFrame([("s2", "Support")], FEATURE_CATALOG)
    eligible = eligible_runs(runs, executions, DEFAULT_CONFIG)
    branches = catalog_branches(eligible, catalog, cases, features, DEFAULT_CONFIG)
    got = {tuple(r[:17]): (r["no_of_runs"], r["no_of_passed_runs"], r["no_of_infra_runs"], r["run_uuids"].count(","))
           for r in rollup_runs(branches, "test").collect()}

    groups = defaultdict(list)
    for r in branches.collect():
        key = (r["exe_date"], r["build_version"], r["test_method"], r["automation_lob"], r["platform"],
               r["framework_type"], r["pipeline"], r["app_name"], r["app_platform"], r["os_version"], r["result"],
               r["state"], r["failure_category_l1"], r["failure_category_l1_triaged"], r["failure_category_l2"],
               r["ticket_id"], r["method_type"])
        groups[key].append(r)
    want = {}
    for key, members in groups.items():
        ids = {m["run_id"] for m in members}
        passed = len(ids) if key[10] == "PASSED" else 0
        l1, tr = key[12], key[13]
        infra = len(ids) if (l1 or "").lower() == "infra" or (l1 == "TC" and (tr or "").lower() == "infra") else 0
        want[key] = (len(ids), passed, infra, len(members) - 1)
    assert got == want
    hot = [v for k, v in got.items() if k[2] == "test_hot" and k[16] == "primary"]
    assert hot == [(3000, 3000, 0, 3299)]


def test_rollup_plan_counts_with_partial_aggregation(spark):
    runs = spark.createDataFrame([_run(1, "test_hot")], TEST_RUNS)
    executions = spark.createDataFrame([("e1", "completed", "auto-trigger")], TEST_EXECUTIONS)
    empty_cat = spark.createDataFrame([], METHOD_CATALOG)
    branches = catalog_branches(eligible_runs(runs, executions), empty_cat, spark.createDataFrame([], CASE_CATALOG),
                                spark.createDataFrame([], FEATURE_CATALOG))
    df = rollup_runs(branches, "test")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") >= 4
    assert "Expand" not in plan
