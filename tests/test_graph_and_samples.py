"""Ticket clusters against a brute-force union-find; triage samples against their population."""

from __future__ import annotations

from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG
from runlens.operators.runs import eligible_runs
from runlens.operators.trends import connected_components, ticket_clusters
from runlens.operators.triage import sampled_failures_for_triage, untriaged_failures
from runlens.functions.expressions import trim_ws
from runlens.sources.load import load_sources


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("L", a)), find(("R", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("L", a)), set()).add(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_components_follow_long_chains(spark):
    # Made-up chain t0-i0-t1-i1-...: one component that needs many rounds.
    edges = [(f"t{k:02d}", f"i{k}") for k in range(12)] + [(f"t{k + 1:02d}", f"i{k}") for k in range(11)]
    edges += [("x", "j"), ("y", "j"), ("z", "k")]
    df = spark.createDataFrame(edges, "left string, right string")
    got = {r["left"]: r["label"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_ticket_clusters_match_union_find(spark, sf_dir):
    from runlens.plans.jobs import stored_form_facts

    test_fact, _ = stored_form_facts(spark, sf_dir)
    pairs = [(r[0], r[1]) for r in test_fact.where(
        F.col("test_case").isNotNull() & F.col("issue_key").isNotNull()
    ).select("test_case", "issue_key").distinct().collect()]
    want = _union_find(pairs)
    got = ticket_clusters(test_fact).collect()
    assert {r["test_case"]: r["cluster_id"] for r in got} == want
    sizes = {}
    for a, label in want.items():
        sizes.setdefault(label, set()).add(a)
    for r in got:
        assert r["cluster_tests"] == len(sizes[r["cluster_id"]])
        issues = {b for a, b in pairs if want[a] == r["cluster_id"]}
        assert r["cluster_issues"] == len(issues)


def test_sample_sizes_and_membership(spark, sf_dir):
    s = load_sources(spark, sf_dir)
    el = eligible_runs(s.test_runs, s.test_executions, DEFAULT_CONFIG)
    sample = sampled_failures_for_triage(el, s.method_catalog, seed=3)
    cat = s.method_catalog.where(F.col("lob").isNotNull()).select(
        trim_ws("automation_name").alias("_n"), F.col("lob").alias("automation_lob")).distinct()
    population = untriaged_failures(el).withColumn("_n", trim_ws("test_method")).join(cat, "_n").select(
        "automation_lob", "run_id").distinct()
    sizes = {r[0]: r[1] for r in population.groupBy("automation_lob").count().collect()}
    got = sample.collect()
    per_lob = {}
    for r in got:
        per_lob.setdefault(r["automation_lob"], []).append(r["run_id"])
    assert {k: len(v) for k, v in per_lob.items()} == {k: min(25, n) for k, n in sizes.items()}
    assert all(len(set(v)) == len(v) for v in per_lob.values())
    members = {(r[0], r[1]) for r in population.collect()}
    assert all((r["automation_lob"], r["run_id"]) in members for r in got)
    again = {(r["automation_lob"], r["run_id"]) for r in sampled_failures_for_triage(el, s.method_catalog, seed=3).collect()}
    other = {(r["automation_lob"], r["run_id"]) for r in sampled_failures_for_triage(el, s.method_catalog, seed=4).collect()}
    assert again == {(r["automation_lob"], r["run_id"]) for r in got}
    assert other != again


def test_components_converge_on_a_long_chain_in_few_rounds(spark, monkeypatch):
    from runlens.functions import graph

    # Made-up chain of 300 tests linked by consecutive shared issues.
    edges = [(f"t{k:04d}", f"i{k}") for k in range(300)] + [(f"t{k + 1:04d}", f"i{k}") for k in range(299)]
    rounds = []
    original = graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: rounds.append(1) or original(df))
    df = spark.createDataFrame(edges, "left string, right string")
    got = {r["left"]: r["label"] for r in connected_components(df).collect()}
    assert set(got.values()) == {"t0000"} and len(got) == 300
    assert len(rounds) - 2 <= 20
