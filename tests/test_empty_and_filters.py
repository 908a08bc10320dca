"""Reports on empty facts, and the dashboard filter rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG
from runlens.operators import facets, reports
from runlens.operators.filters import DashboardFilter, apply_filter, date_predicate
from runlens.sources.schemas import stored_fact_schema


def _empty(spark, grain):
    return spark.createDataFrame([], stored_fact_schema(grain))


def test_empty_facts_give_one_kpi_row_of_zeros_and_no_breakdowns(spark):
    test, scen = _empty(spark, "test"), _empty(spark, "scenario")
    (row,) = reports.kpi_summary(test, scen).collect()
    values = row.asDict()
    assert all(v == 0 for k, v in values.items() if not k.endswith(("_p", "_rate", "_perc")))
    assert all(v == 0.0 for k, v in values.items() if k.endswith(("_p", "_rate", "_perc")))
    assert reports.pass_rate_by(test, scen, "automation_lob").count() == 0
    assert reports.scenario_breakdown_page(reports.breakdown(scen, "scenarioname")).count() == 0
    assert reports.bug_report_page(reports.bug_report(test)).count() == 0
    flt = DashboardFilter.default_window(DEFAULT_CONFIG)
    assert facets.cross_filtered_facets(test, scen, flt).count() == 0
    assert reports.date_extent(test).collect()[0].asDict() == {"first_date": None, "last_date": None}


def _fact(spark, rows):
    cols = "exe_date date, automation_lob string, app_platform string, build_version string, no_of_runs bigint"
    df = spark.createDataFrame(rows, cols)
    full = stored_fact_schema("test")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in full.fields])


def test_window_bounds_are_inclusive_and_default_has_no_upper_bound(spark):
    start = DEFAULT_CONFIG.window_start
    fact = _fact(spark, [
        (start, "Checkout", "A", "1.10003", 1), (start - dt.timedelta(days=1), "Checkout", "A", "1.10003", 1),
        (DEFAULT_CONFIG.as_of + dt.timedelta(days=3), "Checkout", "A", "1.10003", 1),
        (start, "Checkout", "A", "1.10003", 0), (start, None, "A", "1.10003", 1),
    ])
    closed = apply_filter(fact, DashboardFilter.default_window(DEFAULT_CONFIG), "test")
    assert closed.count() == 2  # start day included, zero-run and later rows out
    open_ended = apply_filter(fact, DashboardFilter(automation_lob=("Checkout",)), "test")
    assert open_ended.count() == 2  # no dates given: last 30 days, no upper bound; NULL LOB never matches
    assert date_predicate(DashboardFilter()) is None


def test_release_selection_ignores_case_and_empty_values(spark):
    fact = _fact(spark, [(DEFAULT_CONFIG.as_of, "Checkout", "A", "v.10003.RC", 1),
                         (DEFAULT_CONFIG.as_of, "Checkout", "A", "v.10002", 1)])
    flt = DashboardFilter.default_window(DEFAULT_CONFIG, release=("10003", ""), app_platform=(None,))
    assert [r["build_version"] for r in apply_filter(fact, flt, "test").collect()] == ["v.10003.RC"]


def test_facet_ignores_its_own_filter(spark):
    fact = _fact(spark, [(DEFAULT_CONFIG.as_of, "Checkout", "A", "b1.10000", 2),
                         (DEFAULT_CONFIG.as_of, "Payments", "B", "b2.10001", 3)])
    scen = _empty(spark, "scenario")
    base = DashboardFilter.default_window(DEFAULT_CONFIG)
    picked = DashboardFilter.default_window(DEFAULT_CONFIG, automation_lob=("Checkout",))

    def lob_counts(flt):
        rows = facets.cross_filtered_facets(fact, scen, flt).where(F.col("facet") == "automation_lob").collect()
        return {r["value"]: r["n"] for r in rows}

    assert lob_counts(base) == lob_counts(picked) == {"Checkout": 1, "Payments": 1}
    platforms = facets.cross_filtered_facets(fact, scen, picked).where(F.col("facet") == "app_platform").collect()
    assert {r["value"] for r in platforms} == {"A"}


def test_pages_are_disjoint_and_cover_the_result(spark, sf_dir):
    from runlens.functions.lineage import checkpointed
    from runlens.plans.jobs import stored_form_fact

    test = apply_filter(stored_form_fact(spark, sf_dir, "test"), DashboardFilter.default_window(DEFAULT_CONFIG), "test")
    rows = checkpointed(reports.breakdown(test, "test_case"))
    total = rows.count()
    per_page = 97
    seen, numbers = [], []
    for page_no in range(1, total // per_page + 2):
        got = reports.test_breakdown_page(rows, page_no, per_page).collect()
        assert all(r["total_tests"] == total and r["total_pages"] == -(-total // per_page) for r in got)
        seen += [r["test_case"] for r in got]
        numbers += [r["row_no"] for r in got]
    assert sorted(seen) == sorted(r[0] for r in rows.select("test_case").collect())
    assert numbers == list(range(1, total + 1))
    runs = rows.agg(F.sum("runs"), F.sum("passed_runs")).first()
    (kpi,) = reports.kpi_summary(test, spark.createDataFrame([], stored_fact_schema("scenario"))).collect()
    assert (kpi["runs"], kpi["passed_runs"]) == (runs[0], runs[1])
    assert kpi["fail"] + kpi["passed_runs"] == kpi["runs"]
