"""Dashboard reports over the stored facts.

Every report is a DataFrame function of already filtered fact rows (use
:func:`runlens.operators.filters.apply_filter` for the window and the user's
selections).  Counts of "failures" are numbers of fact rows unless stated;
runs are sums of ``no_of_runs``.  Rates use exact integer half-up rounding
(:func:`runlens.functions.expressions.rate`).

Paging never ranks a whole result in one task: a page is a top-k
(``orderBy(...).offset(n).limit(k)``, which Spark runs as a per-partition
top-k merged at the end) and totals come from scalar subqueries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.functions.expressions import (
    MICROS_PER_DAY,
    calendar_age,
    ceil_div,
    first_token,
    format_percent,
    has_text,
    icontains,
    micros_literal_ts,
    rate,
    whole_days,
)
from runlens.operators import classify as C


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def _sum(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c)), F.lit(0)).cast("long")


def _either(values: tuple[str, ...]) -> Column:
    return F.col("bug_type").isin(*values) | F.col("l1_category").isin(*values)


def kpi_counts(test_rows: DataFrame, scenario_rows: DataFrame) -> DataFrame:
    """One row of every KPI count, from one aggregation over each fact."""
    tests = scenario_rows.agg(F.count_distinct("scenarioname").cast("long")).scalar()
    return test_rows.agg(
        _sum("no_of_runs").alias("runs"),
        _sum("no_of_passed_runs").alias("passed_runs"),
        _sum("dl_failures").alias("dl_failures"),
        F.coalesce(
            F.sum(F.when(F.col("l1_category").isin(C.INFRA, C.MASKED_INFRA), F.col("no_of_runs"))), F.lit(0)
        ).cast("long").alias("infra_runs_new"),
        _count_if(F.col("l1_category") == F.lit(C.INFRA)).alias("only_infra"),
        _count_if(F.col("l1_category") == F.lit(C.MASKED_INFRA)).alias("no_of_masked_infra_runs"),
        _count_if(_either((C.PRODUCT_BUGS, C.POTENTIAL_PRODUCT_BUGS))).alias("product_bugs"),
        _count_if(_either((C.POTENTIAL_PRODUCT_BUGS,))).alias("ppb_failures"),
        _count_if(_either((C.PRODUCT_FLOW_CHANGES,))).alias("pc_failure"),
        _count_if(
            (F.col("bug_type") == F.lit(C.NOT_TRIAGED))
            & (F.col("dl_failures").isNull() | (F.col("dl_failures") == F.lit(0)))
        ).alias("u1"),
        _count_if(F.col("l1_category") == F.lit(C.UNCLASSIFIED)).alias("unclassified_failure"),
        _count_if(F.col("bug_type") == F.lit(C.TEST_SCRIPT_FAILURES)).alias("t_script_failure"),
        _count_if(F.col("bug_type") == F.lit(C.FRAMEWORK_TICKETS)).alias("frame_failures"),
        _count_if(F.col("pb_bug_type") == F.lit("One time")).alias("one_time"),
        _count_if(F.col("pb_bug_type") == F.lit("Intermittent")).alias("intermittent"),
        _count_if(F.col("pb_bug_type") == F.lit("Always")).alias("always"),
        _count_if(F.col("pfc_bug_type") == F.lit("Flow Change")).alias("flow_change"),
        _count_if(F.col("pfc_bug_type") == F.lit("Identifier")).alias("identifier"),
        _count_if(F.col("pfc_bug_type") == F.lit("Others")).alias("others"),
        F.count_distinct("test_case").cast("long").alias("total_features"),
        F.count_distinct("occurence").cast("long").alias("occurrence"),
        F.coalesce(tests, F.lit(0)).cast("long").alias("tests"),
    )


RUN_TOTAL_COLUMNS = ["runs", "passed_runs", "pass_rate", "fail", "fail_rate", "dl_failures", "dl_failures_p",
                     "infra_runs_new", "infra_runs_new_p"]
FAILURE_COUNT_COLUMNS = ["only_infra", "only_infra_p", "no_of_masked_infra_runs", "no_of_masked_infra_runs_p",
                         "product_bugs", "pb_perc", "ppb_failures", "ppb_p", "pc_failure", "pc_failure_p", "u1",
                         "u1_p", "unclassified_failure", "unclassified_failure_p"]
SUBTYPE_COLUMNS = ["t_script_failure", "t_script_failure_p", "frame_failures", "frame_failures_p", "one_time",
                   "one_time_p", "intermittent", "intermittent_p", "always", "always_p", "flow_change",
                   "flow_change_p", "identifier", "identifier_p", "others", "others_p"]
COVERAGE_COLUMNS = ["total_features", "test_methods", "tests", "occurrence"]


def kpi_summary(test_rows: DataFrame, scenario_rows: DataFrame) -> DataFrame:
    """One row of KPIs: run totals, failure counts, subtype counts, coverage and their rates.

    With no rows every count is 0 and every rate 0.0.
    """
    c = kpi_counts(test_rows, scenario_rows)
    runs, tf = F.col("runs"), F.col("total_features")
    fail = (F.col("runs") - F.col("passed_runs")).cast("long")
    out = {
        "runs": runs,
        "passed_runs": F.col("passed_runs"),
        "pass_rate": rate("passed_runs", runs),
        "fail": fail,
        "fail_rate": rate(fail, runs),
        "dl_failures": F.col("dl_failures"),
        "dl_failures_p": rate("dl_failures", runs),
        "infra_runs_new": F.col("infra_runs_new"),
        "infra_runs_new_p": rate("infra_runs_new", runs),
        "only_infra": F.col("only_infra"),
        "only_infra_p": rate("only_infra", runs),
        "no_of_masked_infra_runs": F.col("no_of_masked_infra_runs"),
        "no_of_masked_infra_runs_p": rate("no_of_masked_infra_runs", runs),
        "product_bugs": F.col("product_bugs"),
        "pb_perc": rate("product_bugs", runs),
        "ppb_failures": F.col("ppb_failures"),
        "ppb_p": F.when(F.col("tests") > 0, rate("ppb_failures", runs)).otherwise(F.lit(0.0)),
        "pc_failure": F.col("pc_failure"),
        "pc_failure_p": rate("pc_failure", runs),
        "u1": F.col("u1"),
        "u1_p": rate("u1", runs),
        "unclassified_failure": F.col("unclassified_failure"),
        "unclassified_failure_p": rate("unclassified_failure", runs),
        "t_script_failure": F.col("t_script_failure"),
        "t_script_failure_p": rate("t_script_failure", tf, 1),
        "frame_failures": F.col("frame_failures"),
        "frame_failures_p": rate("frame_failures", tf, 1),
    }
    for k in ("one_time", "intermittent", "always", "flow_change", "identifier", "others"):
        out[k] = F.col(k)
        out[f"{k}_p"] = rate(k, tf)
    out["total_features"] = tf
    out["test_methods"] = tf
    out["tests"] = F.col("tests")
    out["occurrence"] = F.col("occurrence")
    return c.select(*[v.alias(k) for k, v in out.items()])


def kpi_run_totals(test_rows: DataFrame, scenario_rows: DataFrame) -> DataFrame:
    """Run totals and their rates (a slice of :func:`kpi_summary`)."""
    return kpi_summary(test_rows, scenario_rows).select(*RUN_TOTAL_COLUMNS)


def kpi_failure_counts(test_rows: DataFrame, scenario_rows: DataFrame) -> DataFrame:
    """Failure counts by class and their rates (a slice of :func:`kpi_summary`)."""
    return kpi_summary(test_rows, scenario_rows).select(*FAILURE_COUNT_COLUMNS)


def kpi_subtype_counts(test_rows: DataFrame, scenario_rows: DataFrame) -> DataFrame:
    """Failure counts by ticket subtype and their rates (a slice of :func:`kpi_summary`)."""
    return kpi_summary(test_rows, scenario_rows).select(*SUBTYPE_COLUMNS)


def kpi_coverage(test_rows: DataFrame, scenario_rows: DataFrame) -> DataFrame:
    """Distinct tests, scenarios and occurrence values (a slice of :func:`kpi_summary`)."""
    return kpi_summary(test_rows, scenario_rows).select(*COVERAGE_COLUMNS)


GRAND_TOTAL = "Grand total"


def pass_rate_by(test_rows: DataFrame, scenario_rows: DataFrame, dim: str) -> DataFrame:
    """Runs, passes and pass rate per non-NULL ``dim`` over both facts, plus a run-weighted total row."""
    both = test_rows.select(dim, "no_of_runs", "no_of_passed_runs").unionByName(
        scenario_rows.select(dim, "no_of_runs", "no_of_passed_runs")
    ).where(F.col(dim).isNotNull())
    grouped = both.rollup(dim).agg(
        _sum("no_of_runs").alias("runs"),
        _sum("no_of_passed_runs").alias("passed_runs"),
        F.grouping(dim).alias("_g"),
    )
    is_total = F.col("_g") == F.lit(1)
    return grouped.select(
        F.when(is_total, F.lit(GRAND_TOTAL)).otherwise(F.col(dim)).alias(dim),
        "runs",
        "passed_runs",
        rate("passed_runs", "runs").alias("pass_rate"),
        is_total.alias("is_total"),
    )


def breakdown(rows: DataFrame, name: str) -> DataFrame:
    """Per non-NULL ``name`` (scenario or test): ticketed rows, runs, passes and pass rate."""
    return (
        rows.where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(
            _count_if(has_text("bug_id")).alias("bugs"),
            _sum("no_of_runs").alias("runs"),
            _sum("no_of_passed_runs").alias("passed_runs"),
        )
        .select(name, "bugs", "runs", "passed_runs", rate("passed_runs", "runs").alias("pass_rate"))
    )


def page_info(df: DataFrame, per_page: int) -> tuple[Column, Column]:
    """Total rows of a result and its number of pages, as scalar-subquery columns."""
    total = df.agg(F.count(F.lit(1)).cast("long")).scalar()
    return total, ceil_div(total, per_page)


def order_report(df: DataFrame, keys: list[str], descending: tuple[str, ...] = ()) -> DataFrame:
    """Fully sorted report for display; NULLs first when ascending, last when descending."""
    return df.orderBy(*[F.col(k).desc_nulls_last() if k in descending else F.col(k).asc_nulls_first() for k in keys])


def page(df: DataFrame, order: list[Column], page_no: int, per_page: int) -> DataFrame:
    """Rows of 1-based page ``page_no`` with ``row_no`` numbering them within the whole order."""
    first = (page_no - 1) * per_page
    top = df.orderBy(*order).offset(first).limit(per_page) if first else df.orderBy(*order).limit(per_page)
    # The page holds at most per_page rows, so numbering it needs no shuffle of the full result.
    return top.withColumn("row_no", (F.row_number().over(Window.orderBy(*order)) + F.lit(first)).cast("int"))


def scenario_breakdown_page(breakdown_rows: DataFrame, page_no: int = 1, per_page: int = 10) -> DataFrame:
    """A page of the scenario table (most ticketed, worst pass rate first) with a total row over the page."""
    order = [F.col("bugs").desc(), F.col("pass_rate").asc(), F.col("runs").desc(),
             F.col("passed_runs").desc(), F.col("scenarioname").asc()]
    total, pages = page_info(breakdown_rows, per_page)
    rows = page(breakdown_rows, order, page_no, per_page).withColumn("is_total", F.lit(False))
    sums = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        _sum("bugs").alias("bugs"),
        _sum("runs").alias("runs"),
        _sum("passed_runs").alias("passed_runs"),
    ).where(F.col("_n") > 0)
    total_row = sums.select(
        F.lit(GRAND_TOTAL).alias("scenarioname"), "bugs", "runs", "passed_runs",
        rate("passed_runs", "runs").alias("pass_rate"), F.lit(None).cast("int").alias("row_no"),
        F.lit(True).alias("is_total"),
    )
    out = rows.select("scenarioname", "bugs", "runs", "passed_runs", "pass_rate", "row_no", "is_total").unionByName(
        total_row
    )
    return out.withColumn("total_scenarios", total).withColumn("total_pages", pages)


def test_breakdown_page(breakdown_rows: DataFrame, page_no: int = 1, per_page: int = 20) -> DataFrame:
    """A page of the test table, best pass rate first, with paging totals."""
    order = [F.col("pass_rate").desc(), F.col("bugs").desc(), F.col("runs").desc(),
             F.col("passed_runs").desc(), F.col("test_case").asc()]
    total, pages = page_info(breakdown_rows, per_page)
    return page(breakdown_rows, order, page_no, per_page).withColumn("total_tests", total).withColumn(
        "total_pages", pages
    )


BUG_REPORT_COLUMNS = ["bug_id", "project_category", "jira_project", "build_version", "occurrence", "status",
                      "priority", "test_case", "age", "platform", "l1_category", "oosla", "failures"]


# Display defaults of the bug report, applied after the SLA verdict:
# output column -> (fact column, default for NULL or empty text).
BUG_REPORT_DEFAULTS = {
    "bug_id": ("bug_id", "N/A"),
    "project_category": ("project_category_name", "N/A"),
    "jira_project": ("project_name", "N/A"),
    "build_version": ("build_version", "N/A"),
    "occurrence": ("occurence", "N/A"),
    "status": ("status", "Open"),
    "priority": ("priority", "P1"),
    "test_case": ("test_case", "N/A"),
    "platform": ("app_platform", "android"),
}


def fill_bug_defaults(df: DataFrame) -> DataFrame:
    """Bug report columns with display defaults for NULL or empty values; age and failures default to 0."""

    def dflt(c: str, d) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c).cast("string") == F.lit("")), F.lit(d)).otherwise(F.col(c))

    out = {name: dflt(src, d) for name, (src, d) in BUG_REPORT_DEFAULTS.items()}
    out["age"] = F.coalesce(F.col("age"), F.lit(0)).cast("long")
    out["l1_category"] = F.col("l1_category")
    out["oosla"] = F.col("oosla")
    out["failures"] = F.coalesce(F.col("no_of_runs"), F.lit(0)).cast("long")
    return df.select(*[out[c].alias(c) for c in BUG_REPORT_COLUMNS])


def bug_report(test_rows: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ticketed fact rows with bug age, SLA verdict and display defaults."""
    rows = test_rows.where(has_text("bug_id")).select(
        "*", C.bug_age(config.as_of).alias("age"), C.sla_days(config).alias("sla_days")
    ).withColumn("oosla", C.out_of_sla("age", "sla_days"))
    return fill_bug_defaults(rows)


def bug_report_page(report_rows: DataFrame, page_no: int = 1, per_page: int = 10) -> DataFrame:
    """A page of the bug report ordered by ticket, every column ascending as a tie-breaker."""
    order = [F.col(c).asc_nulls_first() for c in BUG_REPORT_COLUMNS]
    total, pages = page_info(report_rows, per_page)
    return page(report_rows, order, page_no, per_page).withColumn("total_bugs", total).withColumn(
        "total_pages", pages
    )


BROWSER_COLUMNS = ["exe_date", "build_version", "scenarioname", "automation_lob", "app_platform", "result",
                   "bug_type", "method_type", "no_of_runs", "no_of_passed_runs", "issue_key", "status", "priority",
                   "bug_creation_date", "no_of_infra_runs"]
BROWSER_FILTERS = ("build_version", "automation_lob", "app_platform", "result", "bug_type", "method_type",
                   "project_name", "project_category_name")


def browser_rows(scenario_fact: DataFrame, term: str | None = None, start=None, end=None, **equals) -> DataFrame:
    """Scenario-fact rows for the release browser: exact filters, optional dates and a search term.

    The term matches scenario, ticket or issue key as a substring ignoring
    ASCII case; ``%`` and ``_`` in it are literal.
    """
    cond = F.lit(True)
    for k, v in equals.items():
        if k not in BROWSER_FILTERS:
            raise ValueError(f"unknown release browser filter: {k}")
        if v is not None and v != "":
            cond = cond & (F.col(k) == F.lit(v))
    if start is not None:
        cond = cond & (F.col("exe_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("exe_date") <= F.lit(end))
    if term:
        cond = cond & (icontains("scenarioname", term) | icontains("bug_id", term) | icontains("issue_key", term))
    return scenario_fact.where(cond)


def browser_order() -> list[Column]:
    """The order of browser rows: newest first, then by all columns."""
    return [F.col("exe_date").desc(), F.col("build_version").desc()] + [
        F.col(c).asc_nulls_first() for c in BROWSER_COLUMNS if c not in ("exe_date", "build_version")
    ]


def release_browser(rows: DataFrame, page_no: int = 1, per_page: int = 50) -> DataFrame:
    """A page of browser rows, newest first, with the match total and page count."""
    total, pages = page_info(rows, per_page)
    return page(rows.select(*BROWSER_COLUMNS), browser_order(), page_no, per_page).withColumn("total", total).withColumn(
        "total_pages", pages
    )


def distinct_names(rows: DataFrame, name: str) -> DataFrame:
    """Distinct names neither NULL nor empty, for the pickers."""
    return rows.where(has_text(name)).select(name).distinct()


def dimension_domains(test_fact: DataFrame) -> DataFrame:
    """Sorted distinct values of LOB, app platform and bug type, numbered within each dimension."""
    dims = ["automation_lob", "app_platform", "bug_type"]
    values = (
        test_fact.select(*dims)
        .unpivot([], dims, "dimension", "value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("dimension").orderBy(F.col("value").asc())
    return values.withColumn("sort_order", F.row_number().over(w).cast("int"))


def date_extent(test_fact: DataFrame) -> DataFrame:
    """First and last execution date; both NULL for an empty fact."""
    return test_fact.agg(F.min("exe_date").alias("first_date"), F.max("exe_date").alias("last_date"))


def release_bucket(config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """First release token contained in the build version, else ``'Other'``."""
    return first_token("build_version", config.release_tokens, "Other")


def runs_by_release_bucket(test_rows: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs, passes, pass rate and distinct builds per release token."""
    return (
        test_rows.withColumn("release", release_bucket(config))
        .groupBy("release")
        .agg(
            _sum("no_of_runs").alias("runs"),
            _sum("no_of_passed_runs").alias("passed_runs"),
            F.count_distinct("build_version").cast("long").alias("builds"),
        )
        .select("release", "runs", "passed_runs", rate("passed_runs", "runs").alias("pass_rate"), "builds")
    )


def daily_pass_rate(test_rows: DataFrame) -> DataFrame:
    """Runs and pass rate per day and line of business."""
    return (
        test_rows.where(F.col("automation_lob").isNotNull())
        .groupBy("exe_date", "automation_lob")
        .agg(_sum("no_of_runs").alias("runs"), _sum("no_of_passed_runs").alias("passed_runs"))
        .select("exe_date", "automation_lob", "runs", "passed_runs", rate("passed_runs", "runs").alias("pass_rate"))
    )


def failure_mix_by_lob(test_rows: DataFrame) -> DataFrame:
    """Share of each line of business's runs per final failure category."""
    pairs = (
        test_rows.where(F.col("automation_lob").isNotNull() & F.col("l1_category").isNotNull())
        .groupBy("automation_lob", "l1_category")
        .agg(F.count(F.lit(1)).cast("long").alias("fact_rows"), _sum("no_of_runs").alias("runs"))
    )
    lob_runs = (
        test_rows.where(F.col("automation_lob").isNotNull())
        .groupBy("automation_lob")
        .agg(_sum("no_of_runs").alias("_lob_runs"))
    )
    return pairs.join(lob_runs, "automation_lob").select(
        "automation_lob", "l1_category", "fact_rows", "runs", rate("runs", "_lob_runs").alias("share")
    )


def latest_day_results(built_test_fact: DataFrame) -> DataFrame:
    """Results of the newest execution day per (app platform, LOB), via the recency rank."""
    rows = built_test_fact.where(F.col("rnk") == F.lit(1))
    return (
        rows.groupBy("app_platform", "automation_lob")
        .agg(
            F.max("exe_date").alias("latest_date"),
            _sum("no_of_runs").alias("runs"),
            _sum("no_of_passed_runs").alias("passed_runs"),
            F.count_distinct(
                F.when(F.col("no_of_runs") > F.col("no_of_passed_runs"), F.col("test_case"))
            ).cast("long").alias("failing_tests"),
        )
        .select("app_platform", "automation_lob", "latest_date", "runs", "passed_runs",
                rate("passed_runs", "runs").alias("pass_rate"), "failing_tests")
    )


def ticket_impact(test_fact: DataFrame) -> DataFrame:
    """Per tracker issue: rows, runs, failed runs, tests, platforms, first/last day and its usual failure type."""
    rows = test_fact.where(F.col("issue_key").isNotNull())
    per_key = rows.groupBy("issue_key").agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        _sum("no_of_runs").alias("runs"),
        F.coalesce(F.sum(F.col("no_of_runs") - F.col("no_of_passed_runs")), F.lit(0)).cast("long").alias("failed_runs"),
        F.count_distinct("test_case").cast("long").alias("tests"),
        F.count_distinct("app_platform").cast("long").alias("app_platforms"),
        F.min("exe_date").alias("first_date"),
        F.max("exe_date").alias("last_date"),
    )
    # Most frequent bug type, ties to the smallest text: minimise (-count, text).
    modes = (
        rows.groupBy("issue_key", "bug_type")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("issue_key")
        .agg(F.min_by("bug_type", F.struct((-F.col("_n")).alias("n"), F.col("bug_type").alias("t"))).alias("bug_type"))
    )
    return per_key.join(modes, "issue_key", "left")


def open_ticket_sla(test_fact: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per open ticket: age to as_of, the tightest SLA over its rows, breach flag and runs."""
    rows = test_fact.where(
        F.col("issue_key").isNotNull() & (F.col("status").isNull() | (F.col("status") != F.lit("Closed")))
    ).withColumn("_sla", C.sla_days(config))
    per = rows.groupBy("issue_key").agg(
        F.min("bug_creation_date").alias("_created"),
        F.min("_sla").cast("int").alias("sla_days"),
        _sum("no_of_runs").alias("runs"),
    )
    age = whole_days(F.col("_created"), micros_literal_ts(config.as_of))
    return per.select(
        "issue_key", age.alias("age"), "sla_days", C.out_of_sla(age, F.col("sla_days")).alias("oosla"), "runs"
    )


def sla_breach_by_project(report_rows: DataFrame) -> DataFrame:
    """Ticketed rows and tickets out of SLA per project and failure category."""
    breached = F.col("oosla") == F.lit("Y")
    return report_rows.groupBy("jira_project", "l1_category").agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        F.count_distinct("bug_id").cast("long").alias("tickets"),
        _count_if(breached).alias("breached_rows"),
        F.count_distinct(F.when(breached, F.col("bug_id"))).cast("long").alias("breached_tickets"),
        _sum("failures").alias("failures"),
    )


def release_readiness(test: DataFrame, as_of: dt.date) -> DataFrame:
    """Go or no-go sheet: per build its pass rate, untriaged failures and open product bugs, worst build first.

    ``oldest_bug_days`` counts calendar days (UTC) from the oldest open bug to
    ``as_of``.  There is one row per build to put in order, however many runs
    it had.
    """
    is_open = (F.col("bug_type") == F.lit(C.PRODUCT_BUGS)) & ~F.col("status").eqNullSafe(F.lit("Closed"))
    created = F.date_from_unix_date(F.floor(F.unix_micros("_oldest") / F.lit(MICROS_PER_DAY)).cast("int"))
    builds = test.groupBy("build_version").agg(
        _sum("no_of_runs").alias("runs"),
        _sum("no_of_passed_runs").alias("passed_runs"),
        F.coalesce(F.sum(F.when(F.col("bug_type") == F.lit(C.NOT_TRIAGED), F.col("no_of_runs"))), F.lit(0)).alias("untriaged_runs"),
        F.count_distinct(F.when(is_open, F.col("issue_key"))).alias("open_bugs"),
        F.min(F.when(is_open, F.col("bug_creation_date"))).alias("_oldest"),
    )
    worst = Window.orderBy(F.col("passed_runs") / F.col("runs"), F.col("runs").desc(), F.col("build_version"))
    sheet = builds.select(
        F.row_number().over(worst).alias("pos"), "build_version", "runs", "passed_runs",
        format_percent(rate("passed_runs", "runs")).alias("pass_rate"), "untriaged_runs", "open_bugs",
        calendar_age(created.cast("string"), as_of).alias("oldest_bug_days"),
    )
    return order_report(sheet, ["pos"])
