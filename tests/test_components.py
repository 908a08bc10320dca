"""Long chains in connected components, and aggregates over no rows."""

from __future__ import annotations

from runlens.functions import graph
from runlens.operators import approx


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    n, rounds = 1000, []
    nodes = [0, *range(n, 0, -1)]
    store = graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: rounds.append(1) or store(df))
    found = graph.connected_components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")).collect()
    assert {tuple(row) for row in found} == {(i, 0) for i in range(n + 1)} and len(found) == n + 1
    assert len(rounds) < 20


def test_components_keep_apart(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("f", "f"), ("a", "b")], "a string, b string")
    found = {tuple(row) for row in graph.connected_components(edges).collect()}
    assert found == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "d")}


def test_distinct_runs_are_exact_for_small_builds(spark):
    rows = [(f"b{size}", f"run-{size}-{i % size}") for size in (1, 7, 150, 400) for i in range(size + 3)]
    rows += [(None, "x"), (None, None), ("none", None)]
    found = approx.approx_distinct_runs_by_build(spark.createDataFrame(rows, "build_version string, run_id string"))
    assert {r[0]: r[1] for r in found.collect()} == {"b1": 1, "b7": 7, "b150": 150, "b400": 400, None: 1, "none": 0}
