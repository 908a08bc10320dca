"""The regression suite against choosing one test after another."""

from __future__ import annotations

import random

from runlens.operators.regression import caught_bugs, regression_suite


def _one_by_one(caught: set[tuple[str, str]]) -> list[tuple]:
    bugs_of: dict[str, set[str]] = {}
    for test, bug in caught:
        bugs_of.setdefault(test, set()).add(bug)
    rows, found = [], set()
    while found != {bug for _, bug in caught}:
        test = min(bugs_of, key=lambda t: (-len(bugs_of[t] - found), t))
        new = len(bugs_of[test] - found)
        found |= bugs_of[test]
        rows.append((len(rows) + 1, test, new, len(bugs_of[test]), len(found)))
    return rows


def test_suite_equals_choosing_one_by_one(spark):
    rng = random.Random(6)
    for tests, bugs, links in ((12, 10, 30), (40, 60, 150), (5, 30, 60), (30, 4, 60)):
        caught = {(f"test_{rng.randrange(tests)}é", f"APP-{int(rng.random() ** 2 * bugs)}") for _ in range(links)}
        frame = spark.createDataFrame([*caught, *list(caught)[:3]], "test_case string, issue_key string")
        assert sorted(map(tuple, regression_suite(frame).collect())) == _one_by_one(caught)
    assert regression_suite(frame.limit(0)).count() == 0


def test_only_failed_product_bugs_count(spark):
    rows = [("a", "B-1", "Product Bugs", "FAILED"), ("a", "B-1", "Product Bugs", "FAILED"), ("b", "B-2", "Infra", "FAILED"),
            ("c", "B-3", "Product Bugs", "failed"), (None, "B-4", "Product Bugs", "FAILED"), ("d", None, "Product Bugs", "FAILED")]
    fact = spark.createDataFrame(rows, "test_case string, issue_key string, bug_type string, result string")
    assert [tuple(r) for r in caught_bugs(fact).collect()] == [("a", "B-1")]
