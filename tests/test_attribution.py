"""Keys that change hands, pass-rate effects and the search's case rule on small inputs with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG
from runlens.functions.expressions import icontains
from runlens.operators import attribution
from runlens.sources.schemas import ISSUE_CHANGELOG, ISSUES, TEST_RUNS

DAY = 86_400_000
UTC = dt.timezone.utc


def _day(n):
    return dt.datetime.fromtimestamp(n * 86_400, UTC)


def _run(run_id, day, ticket):
    values = {"run_id": run_id, "created_at": day * DAY, "ticket_id": ticket}
    return tuple(values.get(f.name) for f in TEST_RUNS.fields)


def _issue(issue_id, key, created):
    return (issue_id, key, 1, "Bug", "Open", "P1", _day(created), None, [])


def test_runs_go_to_the_owner_of_the_key_on_their_day(spark):
    # Issue 1 held APP-1 until day 10, when issue 2 took it over.
    changes = spark.createDataFrame([(1, "Key", "APP-1", _day(10)), (1, "Key", None, _day(11)), (1, "Key", "X-9", None)], ISSUE_CHANGELOG)
    issues = spark.createDataFrame([_issue(1, "NEW-1", 1), _issue(2, " APP-1", 10)], ISSUES)
    runs = spark.createDataFrame(
        [_run("early", 5, "app-1 "), _run("early", 5, "APP-1"), _run("late", 10, "APP-1"), _run("before", 0, "APP-1"),
         _run("new", 12, "NEW-1"), _run("old", 9, "NEW-1"), _run("none", 5, " ")], TEST_RUNS)
    found = attribution.misattributed_tickets(runs, changes, issues).collect()
    assert sorted(map(tuple, found)) == [("APP-1", 1, "NEW-1", 1, 0), ("APP-1", 2, " APP-1", 0, 1)]


def test_effects_add_up_to_the_change_of_the_pass_rate(spark):
    before, after = dt.date(2025, 2, 28), dt.date(2025, 3, 1)
    rows = [(before, "a", 10, 5), (after, "a", 10, 10), (before, "gone", 30, 30), (after, "new", 5, 0), (after, "new", 5, 1),
            (after, None, 9, 0), (dt.date(2025, 1, 28), "a", 99, 0)]
    fact = spark.createDataFrame(rows, "exe_date date, test_case string, no_of_runs long, no_of_passed_runs long")
    found = {r["test_case"]: r for r in attribution.pass_rate_drivers(fact, DEFAULT_CONFIG).collect()}
    assert {name: (r["runs_before"], r["runs_after"]) for name, r in found.items()} == {"a": (10, 10), "gone": (30, 0), "new": (0, 10)}
    assert abs(sum(r["rate_effect"] + r["mix_effect"] for r in found.values()) - (100 * 11 / 20 - 100 * 35 / 40)) < 1e-5
    assert attribution.pass_rate_drivers(fact.where(F.col("exe_date") < after), DEFAULT_CONFIG).count() == 0


def test_search_folds_only_ascii_letters(spark):
    names = spark.createDataFrame([("Checkout (1.5%)",), ("chec\u212aout",), ("CHECKOUT 1x5%",)], "name string")
    assert [r[0] for r in names.where(icontains("name", "checkOUT")).collect()] == ["Checkout (1.5%)", "CHECKOUT 1x5%"]
    assert [r[0] for r in names.where(icontains("name", "t (1.5%)")).collect()] == ["Checkout (1.5%)"]
