"""Ticket suggestions against a brute-force version; dashboard datasets against the standalone reports."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from runlens.config import DEFAULT_CONFIG
from runlens.operators import reports
from runlens.operators.filters import DashboardFilter, apply_filter
from runlens.operators.runs import eligible_runs
from runlens.operators.triage import ticket_suggestion
from runlens.plans.dashboard import dashboard_datasets, stack_datasets
from runlens.plans.jobs import stored_form_facts
from runlens.sources.load import load_sources

WS = " \t\n\r\x0b\x0c"


def _brute_force(runs, changelog, issues):
    former = defaultdict(set)
    for r in changelog:
        if r["field_name"] == "Key" and r["old_value"] is not None:
            former[r["old_value"].strip(WS)].add(r["issue_id"])
    current = defaultdict(set)
    key_of = {}
    for r in issues:
        current[r["issue_key"].strip(WS)].add(r["issue_id"])
        key_of[r["issue_id"]] = r["issue_key"]
    evidence = set()
    for r in runs:
        t = r["ticket_id"]
        if r["result"] != "FAILED" or t is None or t.strip(WS) == "":
            continue
        norm = t.strip(WS).upper()
        ids = former.get(norm) or current.get(norm) or set()
        for i in ids:
            evidence.add((r["test_method"], r["app_platform"], key_of[i], r["run_id"], r["exe_date"]))

    def best(by_platform):
        support, last = defaultdict(set), {}
        for m, p, k, run, d in evidence:
            key = (m, p, k) if by_platform else (m, k)
            support[key].add(run)
            last[key] = max(last.get(key, d), d)
        out = {}
        for key, runs_ in support.items():
            group = key[:-1]
            cand = (len(runs_), last[key], key[-1])
            total = out.get(group, (None, 0))[1] + len(runs_)
            prev = out.get(group, (None, 0))[0]
            out[group] = (max(prev, cand) if prev else cand, total)
        return out

    plat, meth = best(True), best(False)
    want = set()
    for r in runs:
        t = r["ticket_id"]
        if r["result"] != "FAILED" or not (t is None or t.strip(WS) == ""):
            continue
        p = plat.get((r["test_method"], r["app_platform"]))
        m = meth.get((r["test_method"],))
        chosen = p or m
        want.add((r["run_id"], r["test_method"], r["app_platform"], chosen[0][2] if chosen else None))
    return want


def test_ticket_suggestion_matches_brute_force(spark, sf_dir):
    s = load_sources(spark, sf_dir)
    el = eligible_runs(s.test_runs, s.test_executions, DEFAULT_CONFIG)
    got = {(r["run_id"], r["test_method"], r["app_platform"], r["suggested_issue_key"])
           for r in ticket_suggestion(el, s.issue_changelog, s.issues).collect()}
    want = _brute_force(el.collect(), s.issue_changelog.collect(), s.issues.collect())
    assert got == want


def test_dashboard_datasets_equal_standalone_reports(spark, sf_dir):
    test, scen = stored_form_facts(spark, sf_dir)
    flt = DashboardFilter.default_window(DEFAULT_CONFIG)
    stacked = stack_datasets(dashboard_datasets(test, scen, flt, DEFAULT_CONFIG)).collect()
    by_name = defaultdict(list)
    for r in stacked:
        by_name[r["dataset"]].append(json.loads(r["row"]))
    test_rows = apply_filter(test, flt, "test", DEFAULT_CONFIG)
    scen_rows = apply_filter(scen, flt, "scenario", DEFAULT_CONFIG)
    kpis = reports.kpi_summary(test_rows, scen_rows).collect()[0].asDict()
    assert by_name["kpis"] == [kpis]
    lob = reports.pass_rate_by(test_rows, scen_rows, "automation_lob")
    assert Counter(tuple(sorted(d.items())) for d in by_name["pass_rate_by_lob"]) == Counter(
        tuple(sorted(r.asDict().items())) for r in lob.collect())
    names = {r[0] for r in reports.distinct_names(test_rows, "test_case").collect()}
    assert {d["test_case"] for d in by_name["test_names"]} == names
    assert len(by_name["bugs"]) == min(10, reports.bug_report(test_rows).count())
    assert set(by_name) == {"facets", "kpis", "pass_rate_by_lob", "pass_rate_by_app_platform", "scenarios",
                            "tests", "bugs", "scenario_names", "test_names"}


def test_ticket_suggestion_beats_a_constant_on_held_out_runs(spark, sf_dir):
    from runlens.operators.triage import evaluate_ticket_suggestion

    s = load_sources(spark, sf_dir)
    el = eligible_runs(s.test_runs, s.test_executions, DEFAULT_CONFIG)
    (r,) = evaluate_ticket_suggestion(el, s.issue_changelog, s.issues).collect()
    assert r["held_out_runs"] > 0
    assert r["accuracy"] > r["baseline"]
