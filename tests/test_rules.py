"""Truth tables for the classification rules and the edge cases they must keep.

All rows here are small, hand-built inputs made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from runlens.config import DEFAULT_CONFIG
from runlens.functions.expressions import rate, trim_ws, whole_days
from runlens.operators import classify as C
from runlens.operators.issues import issue_flags
from runlens.operators.runs import drop_excluded
from runlens.sources.schemas import ISSUES

FLAG_SCHEMA = (
    "result string, bug_id string, no_of_infra_runs bigint, issue_type string, pb_flag int, ppb_flag int, "
    "pfc_flag int, ts_flag int, fw_flag int, mi_flag int, infra_flag int, frequency string, pfc_kind string, "
    "failure_category_l1 string, failure_category_l1_triaged string"
)


def _row(**kw):
    base = dict(result="FAILED", bug_id="BUG-1", no_of_infra_runs=0, issue_type="Bug", pb_flag=0, ppb_flag=0,
                pfc_flag=0, ts_flag=0, fw_flag=0, mi_flag=0, infra_flag=0, frequency=None, pfc_kind="Others",
                failure_category_l1="TC", failure_category_l1_triaged="")
    base.update(kw)
    return tuple(base[k.split()[0]] for k in FLAG_SCHEMA.split(", "))


def _classify(spark, rows):
    df = spark.createDataFrame(rows, FLAG_SCHEMA)
    return [r.asDict() for r in C.classify(df).withColumn("l1_category", C.l1_category()).collect()]


BUG_TYPE_CASES = [
    (dict(pb_flag=1), "Product Bugs"),
    (dict(pb_flag=1, no_of_infra_runs=1), "NA"),
    (dict(ppb_flag=1), "Potential Product Bugs"),
    (dict(pfc_flag=1), "Product Flow Changes"),
    (dict(ts_flag=1, issue_type="BUG"), "Test Script Failures"),
    (dict(ts_flag=1, issue_type="Task"), "Others"),
    (dict(mi_flag=1, no_of_infra_runs=3), "Masked Infra"),
    (dict(fw_flag=1, no_of_infra_runs=3), "Framework Tickets"),
    (dict(bug_id=None), "Not triaged"),
    (dict(bug_id=""), "Not triaged"),
    (dict(), "Others"),
    (dict(infra_flag=1), "NA"),
    (dict(result="PASSED"), "NA"),
    # An unknown ticket has NULL flags, so it is neither "Others" nor "Not triaged".
    (dict(pb_flag=None, ppb_flag=None, pfc_flag=None, ts_flag=None, fw_flag=None, mi_flag=None,
          infra_flag=None), "NA"),
]


@pytest.mark.parametrize("fields,expected", BUG_TYPE_CASES)
def test_bug_type_first_match(spark, fields, expected):
    assert _classify(spark, [_row(**fields)])[0]["bug_type"] == expected


def test_subtypes_and_occurrence(spark):
    rows = _classify(spark, [
        _row(pb_flag=1, frequency="Always"),
        _row(pb_flag=1, frequency=None),
        _row(pfc_flag=1, frequency="One time", pfc_kind="Identifier"),
        _row(frequency="Intermittent"),
    ])
    assert [(r["pb_bug_type"], r["pfc_bug_type"], r["occurence"]) for r in rows] == [
        ("Always", "NA", "Always"), ("NA", "NA", ""), ("NA", "Identifier", "One time"), ("NA", "NA", ""),
    ]


L1_CASES = [
    (dict(failure_category_l1="INFRA", pb_flag=1, frequency="Always", no_of_infra_runs=1), "Product Bugs"),
    (dict(failure_category_l1="INFRA", no_of_infra_runs=1, infra_flag=1), "Infra"),
    (dict(failure_category_l1="Infra", no_of_infra_runs=1, bug_id=None), "Unclassified"),
    (dict(failure_category_l1="tc", failure_category_l1_triaged="infra", no_of_infra_runs=0), "Masked Infra"),
    (dict(ppb_flag=1), "Potential Product Bugs"),
    (dict(failure_category_l1="TC", failure_category_l1_triaged="infra_dl"), "Unclassified"),
    (dict(failure_category_l1="infra_dl", bug_id="X", infra_flag=0), "DL Failures"),
    (dict(failure_category_l1="TC", failure_category_l1_triaged="", bug_id="X", infra_flag=1), "Unclassified"),
    (dict(failure_category_l1="TC", failure_category_l1_triaged="", result="PASSED", infra_flag=1), "Unclassified"),
    (dict(failure_category_l1="", failure_category_l1_triaged="", result="PASSED", infra_flag=1), "NA"),
    (dict(failure_category_l1="", failure_category_l1_triaged="", result="FAILED", infra_flag=1), "Unclassified"),
]


@pytest.mark.parametrize("fields,expected", L1_CASES)
def test_l1_category_first_match(spark, fields, expected):
    assert _classify(spark, [_row(**fields)])[0]["l1_category"] == expected


def _issue(spark, labels):
    row = (1, "BUG-1", 1, "Bug", "Open", "P1", dt.datetime(2025, 1, 1), None, labels)
    return issue_flags(spark.createDataFrame([row], ISSUES), DEFAULT_CONFIG).collect()


def test_flow_change_kind_underscore_is_a_wildcard(spark):
    (r,) = _issue(spark, ["E2EAutomation", "E2EProductFlowChange", "#E2EPFCxIdentifier"])
    assert (r["pfc_flag"], r["pfc_kind"]) == (1, "Identifier")


def test_flags_need_the_automation_label_except_framework(spark):
    (r,) = _issue(spark, ["#E2EProductBug", "#E2EFramework"])
    assert (r["pb_flag"], r["fw_flag"]) == (0, 1)


def test_untracked_issue_is_dropped_and_null_label_elements_skipped(spark):
    assert _issue(spark, ["misc", None, "other"]) == []
    (r,) = _issue(spark, [None, "E2EAutomation", "#E2EOneTime"])
    assert r["frequency"] == "One time"


def test_age_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 23), dt.datetime(2025, 1, 3, 1)), (dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 1, 1))],
        "a timestamp, b timestamp",
    )
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [1, -1]


def _sla_rows(spark, rows):
    df = spark.createDataFrame(
        rows, "bug_type string, l1_category string, priority string, status string, "
              "bug_creation_date timestamp, bug_resolution_date timestamp",
    )
    out = df.select(C.bug_age(DEFAULT_CONFIG.as_of).alias("age"), C.sla_days(DEFAULT_CONFIG).alias("sla_days"))
    return [(r["age"], r["sla_days"]) for r in out.select("*", C.out_of_sla().alias("o")).collect()], \
        [r["o"] for r in out.select(C.out_of_sla().alias("o")).collect()]


def test_sla_breach_boundaries(spark):
    as_of = dt.datetime(2025, 3, 31)
    rows = [
        ("Product Bugs", "Product Bugs", "P1", "Open", as_of - dt.timedelta(days=7), None),
        ("Product Bugs", "Product Bugs", "P1", "Open", as_of - dt.timedelta(days=8), None),
        ("Test Script Failures", "Test Script Failures", "P0", "Open", as_of - dt.timedelta(days=300), None),
        ("Product Bugs", "Product Bugs", None, "Open", as_of - dt.timedelta(days=300), None),
        ("NA", "Infra", "P0", "Open", as_of - dt.timedelta(days=2), None),
        ("Product Flow Changes", "Product Flow Changes", "P9", "Closed", dt.datetime(2025, 1, 1),
         dt.datetime(2025, 1, 20)),
    ]
    pairs, verdicts = _sla_rows(spark, rows)
    assert pairs == [(7, 7), (8, 7), (300, None), (300, None), (2, 1), (19, 14)]
    assert verdicts == ["N", "Y", "N", "N", "Y", "Y"]


def test_rate_rounds_half_up_in_integers(spark):
    df = spark.createDataFrame([(23, 4000), (1, 8), (5, 0), (5, None), (1, 3)], "x long, d long")
    assert [r[0] for r in df.select(rate("x", "d")).collect()] == [0.58, 12.5, 0.0, 0.0, 33.33]
    assert [r[0] for r in df.select(rate("x", "d", 1)).collect()] == [0.6, 12.5, 0.0, 0.0, 33.3]


def test_trim_removes_tabs_and_spaces(spark):
    df = spark.createDataFrame([("\ttest_a \t",), (" b",)], "s string")
    assert [r[0] for r in df.select(trim_ws("s")).collect()] == ["test_a", "b"]


def test_not_in_semantics_of_exclusions(spark):
    rows = spark.createDataFrame([("m1",), ("m2",), (None,)], "test_case string")
    listed = spark.createDataFrame([("m1",)], "test_method string")
    with_null = spark.createDataFrame([("m1",), (None,)], "test_method string")
    empty = spark.createDataFrame([], "test_method string")
    assert sorted(r[0] for r in drop_excluded(rows, "test_case", listed).collect()) == ["m2"]
    assert drop_excluded(rows, "test_case", with_null).count() == 0
    assert drop_excluded(rows, "test_case", empty).count() == 3


def test_display_helpers(spark):
    from runlens.functions.expressions import calendar_age, format_percent
    from runlens.operators.reports import order_report

    df = spark.createDataFrame([("2025-03-01", 84.5), ("bad", 0.0), (None, 100.0)], "d string, r double")
    out = df.select(calendar_age("d", dt.date(2025, 3, 31)).alias("a"), format_percent("r").alias("p")).collect()
    assert [(r["a"], r["p"]) for r in out] == [(30, "84.50%"), (None, "0.00%"), (None, "100.00%")]
    ordered = order_report(df, ["r", "d"], descending=("r",)).collect()
    assert [r["r"] for r in ordered] == [100.0, 84.5, 0.0]
