"""Runnable jobs: each takes a Spark session and the folder of source tables.

These are the entry points a scheduler or a notebook calls.  Report jobs
compute the stored form of both facts straight from the sources (lazily, in
one plan) and apply the dashboard's default window, or the filter and page
given.  A deployment serving many reads sets ``store_root`` in its config: the
same jobs then read the published facts.  Jobs that write (snapshots, the
refresh log, the quarantine, models) use a store root on shared storage,
by default under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from runlens.config import DEFAULT_CONFIG, ReportConfig
from runlens.operators import approx, attribution, audits, facets, facts, history, issues, regression, reports, risk, runs, trends, triage
from runlens.functions.lineage import checkpointed
from runlens.operators.filters import DashboardFilter, apply_filter, date_bounds
from runlens.plans import coverage, pages, refresh, store
from runlens.plans.dashboard import dashboard_datasets, stack_datasets
from runlens.sources.load import Sources, load_run_retries, load_sources, table_path
from runlens.streaming import broken_tests
from runlens.streaming import runs as streaming
from runlens.sources.schemas import TEST_RUNS

CONFIG = DEFAULT_CONFIG


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return load_sources(spark, source_dir)


def _eligible(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    s = _sources(spark, source_dir)
    return runs.eligible_runs(s.test_runs, s.test_executions, config)


def stored_form_fact(spark: SparkSession, source_dir: str, grain: str, config: ReportConfig = CONFIG,
                     flt: DashboardFilter | None = None) -> DataFrame:
    """One fact in its stored 27-column form, under a filter if given.

    Read from the published facts under ``config.store_root``, else computed
    from the sources without writing; the filter's dates then reach the scan
    of the runs.
    """
    if config.store_root is not None:
        fact = store.read_fact(spark, config.store_root, grain)
    else:
        s = _sources(spark, source_dir)
        wanted = s.test_runs if flt is None else runs.created_between(s.test_runs, *date_bounds(flt, config))
        eligible = runs.eligible_runs(wanted, s.test_executions, config)
        fact = store.conform_fact(facts.build_fact(s, grain, config, eligible=eligible, with_rank=False), grain,
                                  dt.datetime.now(dt.timezone.utc))
    return fact if flt is None else apply_filter(fact, flt, grain, config)


def stored_form_facts(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG
                      ) -> tuple[DataFrame, DataFrame]:
    """Both facts in their stored 27-column form."""
    return stored_form_fact(spark, source_dir, "test", config), stored_form_fact(spark, source_dir, "scenario", config)


def _test_window(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                 flt: DashboardFilter | None = None) -> DataFrame:
    return stored_form_fact(spark, source_dir, "test", config, flt or DashboardFilter.default_window(config))


def _scenario_window(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                     flt: DashboardFilter | None = None) -> DataFrame:
    return stored_form_fact(spark, source_dir, "scenario", config, flt or DashboardFilter.default_window(config))


def _window(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
            flt: DashboardFilter | None = None) -> tuple[DataFrame, DataFrame]:
    return _test_window(spark, source_dir, config, flt), _scenario_window(spark, source_dir, config, flt)


def _for_page(rows: DataFrame, config: ReportConfig) -> DataFrame:
    """Rows that a page and its total both read: stored once if they were built from the sources."""
    return rows if config.store_root is not None else checkpointed(rows)


# Fact pipeline -----------------------------------------------------------------------------------

def eligible_runs(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Runs that qualify for reporting, with execution date and app platform."""
    return _eligible(spark, source_dir, config)


def test_run_rollup(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Distinct-run counts per test method and the 17 rollup keys, both catalog branches."""
    return facts.run_rollup(_sources(spark, source_dir), "test", config)


def scenario_run_rollup(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Distinct-run counts per scenario and the rollup keys, excluded methods removed first."""
    return facts.run_rollup(_sources(spark, source_dir), "scenario", config)


def ticket_resolution(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Each ticket text seen on runs and the issue ids it resolves to."""
    s = _sources(spark, source_dir)
    return issues.ticket_resolution(s.test_runs, s.issue_changelog, s.issues)


def issue_flags(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Tracked issues with their classification flags."""
    return issues.issue_flags(_sources(spark, source_dir).issues, config)


def enriched_test_rows(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Reportable test rollup rows with issue, project and platform-count details."""
    return facts.enriched_rows(_sources(spark, source_dir), "test", config)


def classified_test_rows(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Enriched test rows with failure type, subtypes and occurrence."""
    return facts.classified_rows(_sources(spark, source_dir), "test", config)


def l1_category_rows(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Classified test rows with their final failure category."""
    return facts.l1_category_rows(_sources(spark, source_dir), "test", config)


def build_test_fact(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """The 39-column test-grain fact."""
    return facts.build_fact(_sources(spark, source_dir), "test", config)


def build_scenario_fact(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """The 38-column scenario-grain fact."""
    return facts.build_fact(_sources(spark, source_dir), "scenario", config)


# Storage -----------------------------------------------------------------------------------------

def _store_root(spark: SparkSession, source_dir: str) -> str:
    return store.default_store_root(spark, source_dir)


def _load_and_read(spark: SparkSession, source_dir: str, grain: str, config: ReportConfig = CONFIG) -> DataFrame:
    s = _sources(spark, source_dir)
    root = _store_root(spark, source_dir)
    loaded_at = dt.datetime.now(dt.timezone.utc)
    fact = store.conform_fact(facts.build_fact(s, grain, config, with_rank=False), grain, loaded_at)
    store.write_snapshot(fact, root, grain)
    return store.read_fact(spark, root, grain)


def stored_test_fact(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Load the test fact as a new published snapshot and read it back."""
    return _load_and_read(spark, source_dir, "test", config)


def stored_scenario_fact(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Load the scenario fact as a new published snapshot and read it back."""
    return _load_and_read(spark, source_dir, "scenario", config)


def refresh_facts(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Rebuild and publish both facts; returns the refresh-log rows of this refresh."""
    result = refresh.refresh_facts(spark, _sources(spark, source_dir), _store_root(spark, source_dir), config)
    return result.log


def incremental_fact_refresh(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Update the stored test fact in place of changed dates; returns the stored table after it."""
    root = _store_root(spark, source_dir)
    refresh.incremental_refresh(spark, _sources(spark, source_dir), root, config)
    return store.read_fact(spark, root, "test")


def latest_refresh(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Newest refresh outcome per refresh type in this store's refresh log."""
    return refresh.latest_refresh(store.read_refresh_log(spark, _store_root(spark, source_dir)))


def _published_root(spark: SparkSession, source_dir: str, config: ReportConfig) -> str:
    """The store root, with both facts loaded into it if it has none yet."""
    root = config.store_root or _store_root(spark, source_dir)
    if any(store.published_version(spark, root, grain) is None for grain in store.TABLES):
        result = refresh.refresh_facts(spark, _sources(spark, source_dir), root, config)
        if result.outcome != "success":
            raise RuntimeError(f"the facts could not be loaded: {[row['status'] for row in result.log.collect()]}")
    return root


def rolling_test_coverage(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Distinct tests of the last 7 and 28 days per line of business and day, and those gone quiet, from stored bitmaps."""
    root = _published_root(spark, source_dir, config)
    coverage.index_coverage(spark, root)
    return coverage.rolling_coverage(coverage.read_coverage(spark, root))


def fact_freshness(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Row count, latest execution date and load time of both stored facts, which are first loaded if there are none."""
    root = _published_root(spark, source_dir, config)
    return refresh.fact_freshness(*(store.read_fact(spark, root, grain) for grain in ("test", "scenario")))


def validated_test_runs(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Valid raw run rows; the others are written to a quarantine table with their reason.

    Counts of valid and quarantined rows are observed while the quarantine is
    written and appended to the refresh log as a ``validation`` row.
    """
    raw = spark.read.schema(TEST_RUNS).parquet(table_path(source_dir, "test_runs"))
    tagged = raw.withColumn("reject_reason", audits.run_reject_reason())
    root = _store_root(spark, source_dir)
    obs = Observation(f"run_validation_{uuid.uuid4().hex}")
    observed = tagged.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("quarantined"),
    )
    stamp = dt.datetime.now(dt.timezone.utc)
    quarantine = f"{root}/quarantine/test_runs/{stamp.strftime('%Y%m%dT%H%M%S%fZ')}"
    observed.where(F.col("reject_reason").isNotNull()).write.mode("errorifexists").parquet(quarantine)
    counts = obs.get
    valid_rows = int(counts["rows"]) - int(counts["quarantined"])
    store.append_log(spark, root, [(
        "validation", dt.datetime.now(dt.timezone.utc), valid_rows, "success",
        f"valid={valid_rows} quarantined={int(counts['quarantined'])} quarantine={quarantine}",
    )])
    return tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")


# Reports over the default window -------------------------------------------------------------------

def filtered_test_fact(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Test fact rows under a multi-select filter (release 10003/10004, two LOBs, two platforms)."""
    flt = DashboardFilter(release=("10003", "10004"), automation_lob=("Checkout", "Payments"),
                          app_platform=("SHOPPER ANDROID", "SHOPPER IOS"))
    return stored_form_fact(spark, source_dir, "test", config, flt).drop("last_updated")


def kpi_summary(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                flt: DashboardFilter | None = None) -> DataFrame:
    """One row of KPIs over the last 30 days: run totals, failure counts by class and subtype, coverage, rates."""
    return reports.kpi_summary(*_window(spark, source_dir, config, flt))


def kpi_run_totals(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                   flt: DashboardFilter | None = None) -> DataFrame:
    """Runs, passes, failures, DL failures and infra runs over the last 30 days, with their rates."""
    return reports.kpi_run_totals(*_window(spark, source_dir, config, flt))


def kpi_failure_counts(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                       flt: DashboardFilter | None = None) -> DataFrame:
    """Failure rows by class over the last 30 days, each as a share of runs."""
    return reports.kpi_failure_counts(*_window(spark, source_dir, config, flt))


def kpi_subtype_counts(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                       flt: DashboardFilter | None = None) -> DataFrame:
    """Failure rows by ticket subtype over the last 30 days, each per distinct test."""
    return reports.kpi_subtype_counts(*_window(spark, source_dir, config, flt))


def kpi_coverage(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                 flt: DashboardFilter | None = None) -> DataFrame:
    """Distinct tests, scenarios and occurrence values over the last 30 days."""
    return reports.kpi_coverage(*_window(spark, source_dir, config, flt))


def pass_rate_by_lob(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                     flt: DashboardFilter | None = None) -> DataFrame:
    """Runs, passes and pass rate per line of business over both facts, plus a grand total."""
    return reports.pass_rate_by(*_window(spark, source_dir, config, flt), "automation_lob")


def pass_rate_by_app_platform(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                              flt: DashboardFilter | None = None) -> DataFrame:
    """Runs, passes and pass rate per app platform over both facts, plus a grand total."""
    return reports.pass_rate_by(*_window(spark, source_dir, config, flt), "app_platform")


def scenario_breakdown(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                       flt: DashboardFilter | None = None) -> DataFrame:
    """Per scenario over the last 30 days: ticketed rows, runs, passes, pass rate."""
    return reports.breakdown(_scenario_window(spark, source_dir, config, flt), "scenarioname")


def scenario_breakdown_page(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                            flt: DashboardFilter | None = None, page: int = 1) -> DataFrame:
    """First page of the scenario table (most ticketed, worst pass rate first) with a page total row."""
    # The page and its total both read the breakdown: materialise it once (one row per scenario).
    return reports.scenario_breakdown_page(_for_page(scenario_breakdown(spark, source_dir, config, flt), config), page, 10)


def test_breakdown(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                   flt: DashboardFilter | None = None) -> DataFrame:
    """Per test method over the last 30 days: ticketed rows, runs, passes, pass rate."""
    return reports.breakdown(_test_window(spark, source_dir, config, flt), "test_case")


def test_breakdown_page(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                        flt: DashboardFilter | None = None, page: int = 1) -> DataFrame:
    """First page of the test table (best pass rate first) with paging totals."""
    return reports.test_breakdown_page(_for_page(test_breakdown(spark, source_dir, config, flt), config), page, 20)


def bug_report(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
               flt: DashboardFilter | None = None) -> DataFrame:
    """Ticketed test-fact rows of the last 30 days with bug age, SLA verdict and display defaults."""
    return reports.bug_report(_test_window(spark, source_dir, config, flt), config)


def bug_report_page(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                    flt: DashboardFilter | None = None, page: int = 1) -> DataFrame:
    """First page of the bug report, ordered by ticket, with the ticketed-row total and page count."""
    return reports.bug_report_page(_for_page(bug_report(spark, source_dir, config, flt), config), page, 10)


def release_browser(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG, page: int = 1) -> DataFrame:
    """Failed primary-branch scenario rows matching 'checkout', newest first, first page of 50."""
    scenario = stored_form_fact(spark, source_dir, "scenario", config)
    rows = reports.browser_rows(scenario, term="checkout", result="FAILED", method_type="primary")
    return reports.release_browser(_for_page(rows, config), page, 50)


def release_browser_last_page(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG, per_page: int = 50) -> DataFrame:
    """The last page of the unfiltered release browser, where the history begins, read from pages stored per snapshot."""
    root = _published_root(spark, source_dir, config)
    report = store.read_fact(spark, root, "scenario").select(*reports.BROWSER_COLUMNS)
    folder = pages.published_pages(
        spark, root, "release_browser", store.published_version(spark, root, "scenario"), report, reports.browser_order())
    last = max(1, -(-pages.count_rows(spark, folder) // per_page))
    return pages.read_page(spark, folder, report.schema, last, per_page)


def cross_filtered_facets(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Facet counts for ten dimensions under a LOB and platform selection, each ignoring its own filter."""
    flt = DashboardFilter.default_window(config, automation_lob=("Checkout", "Payments"),
                                         app_platform=("SHOPPER ANDROID",))
    window = DashboardFilter(start=flt.start, end=flt.end)
    test, scenario = (stored_form_fact(spark, source_dir, grain, config, window) for grain in ("test", "scenario"))
    return facets.cross_filtered_facets(test, scenario, flt, config)


def global_facets(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Unfiltered value counts of the release browser's nine filter dimensions."""
    test, scenario = stored_form_facts(spark, source_dir, config)
    return facets.global_facets(scenario, test)


def top_builds(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """The 30 most frequent builds of the scenario fact, for the build filter menu."""
    return facets.top_builds(stored_form_fact(spark, source_dir, "scenario", config))


def scenario_names(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Scenarios available under the last-30-days Checkout selection, for the scenario picker."""
    flt = DashboardFilter.default_window(config, automation_lob=("Checkout",))
    return reports.distinct_names(stored_form_fact(spark, source_dir, "scenario", config, flt), "scenarioname")


def test_names(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Test methods available under the last-30-days Checkout selection, for the test picker."""
    flt = DashboardFilter.default_window(config, automation_lob=("Checkout",))
    return reports.distinct_names(stored_form_fact(spark, source_dir, "test", config, flt), "test_case")


def dimension_domains(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Sorted distinct LOBs, app platforms and bug types of the test fact, for filter menus."""
    return reports.dimension_domains(stored_form_fact(spark, source_dir, "test", config))


def date_extent(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """First and last execution date of the test fact, for the date picker."""
    return reports.date_extent(stored_form_fact(spark, source_dir, "test", config))


def runs_by_release_bucket(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                           flt: DashboardFilter | None = None) -> DataFrame:
    """Runs, passes, pass rate and build count per release token over the last 30 days."""
    return reports.runs_by_release_bucket(_test_window(spark, source_dir, config, flt), config)


def daily_pass_rate(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                    flt: DashboardFilter | None = None) -> DataFrame:
    """Daily runs and pass rate per line of business over the last 30 days."""
    return reports.daily_pass_rate(_test_window(spark, source_dir, config, flt))


def failure_mix_by_lob(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                       flt: DashboardFilter | None = None) -> DataFrame:
    """Share of each line of business's runs per final failure category over the last 30 days."""
    return reports.failure_mix_by_lob(_test_window(spark, source_dir, config, flt))


def latest_day_results(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Results of the newest execution day per app platform and LOB, through the recency rank."""
    return reports.latest_day_results(build_test_fact(spark, source_dir, config))


def ticket_impact(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Per tracker issue: rows, runs, failed runs, tests, platforms, first and last day, usual failure type."""
    return reports.ticket_impact(stored_form_fact(spark, source_dir, "test", config))


def open_ticket_sla(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Per open ticket: age, tightest SLA over its rows, breach flag and runs."""
    return reports.open_ticket_sla(stored_form_fact(spark, source_dir, "test", config), config)


def sla_breach_by_project(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Ticketed rows and tickets out of SLA per project and failure category."""
    return reports.sla_breach_by_project(bug_report(spark, source_dir, config))


def release_readiness(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                      flt: DashboardFilter | None = None) -> DataFrame:
    """Go or no-go sheet per build from the published facts, worst build first; loads them if there are none."""
    root = _published_root(spark, source_dir, config)
    flt = flt or DashboardFilter.default_window(config)
    return reports.release_readiness(_test_window(spark, source_dir, replace(config, store_root=root), flt),
                                     flt.end or config.as_of)


def restated_results(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                     previous: dt.date | None = None) -> DataFrame:
    """Past results that changed since the refresh of ``previous``, by default the day before ``as_of``."""
    s = _sources(spark, source_dir)
    previous = previous or config.as_of - dt.timedelta(days=1)
    known = replace(s, test_runs=s.test_runs.where(F.col("ingest_date") <= F.lit(previous.isoformat())))
    before, after = (
        store.conform_fact(facts.build_fact(state, "test", config, with_rank=False), "test", None).drop("last_updated")
        for state in (known, s))
    return history.restated_results(before, after)


def dashboard(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
              flt: DashboardFilter | None = None) -> DataFrame:
    """Every dashboard dataset under the default window, stacked as (dataset, row as JSON)."""
    flt = flt or DashboardFilter.default_window(config)
    # Nine datasets read the same two facts; facets leave out one selection at a
    # time, so only the dates are applied here.
    dates = DashboardFilter(*date_bounds(flt, config))
    test, scenario = (_for_page(rows, config) for rows in _window(spark, source_dir, config, dates))
    return stack_datasets(dashboard_datasets(test, scenario, flt, config))


# Audits and trends --------------------------------------------------------------------------------

def issue_key_history(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Every key each tracker issue has been known by, and how many are reused by other issues."""
    s = _sources(spark, source_dir)
    return issues.issue_key_history(s.issues, s.issue_changelog)


def catalog_conflicts(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Test methods the catalogs map to several scenarios or lines of business."""
    s = _sources(spark, source_dir)
    return audits.catalog_conflicts(s.method_catalog, s.case_catalog, s.feature_catalog)


def issue_quality_audit(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Tracker issues whose dates, status, project, priority or labels distort reporting."""
    s = _sources(spark, source_dir)
    return audits.issue_quality_audit(s.issues, s.projects)


def duplicate_run_audit(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Run ids ingested more than once: copies, distinct versions, ingest span, re-triage."""
    return audits.duplicate_run_audit(_sources(spark, source_dir).test_runs)


def uncataloged_methods(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Eligible test methods found in neither catalog, which never reach the facts."""
    s = _sources(spark, source_dir)
    return audits.uncataloged_methods(runs.eligible_runs(s.test_runs, s.test_executions, config),
                                      s.method_catalog, s.case_catalog)


def unknown_ticket_runs(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Ticket texts on eligible runs that match no tracker issue key."""
    s = _sources(spark, source_dir)
    return audits.unknown_ticket_runs(runs.eligible_runs(s.test_runs, s.test_executions, config),
                                      s.issue_changelog, s.issues)


def unreported_runs(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Run rows per day that reached the test fact, or the rule that kept them out."""
    return audits.unreported_runs(_sources(spark, source_dir), config)


def time_to_triage(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Per ticket, days from the first failure of its tests to the first failed run that carries it."""
    s = _sources(spark, source_dir)
    return history.time_to_triage(runs.eligible_runs(s.test_runs, s.test_executions, config), s.issue_changelog, s.issues)


def recurring_closed_tickets(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Closed issues that failed runs still carry after their resolution."""
    s = _sources(spark, source_dir)
    return history.recurring_closed_tickets(
        runs.eligible_runs(s.test_runs, s.test_executions, config), s.issue_changelog, s.issues)


def misattributed_tickets(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Runs credited to the wrong issue because their ticket's key has changed hands."""
    s = _sources(spark, source_dir)
    return attribution.misattributed_tickets(
        runs.eligible_runs(s.test_runs, s.test_executions, config), s.issue_changelog, s.issues)


def overcounted_runs(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Per day, the runs that reports count, the runs that really ran, and the causes of the difference."""
    s = _sources(spark, source_dir)
    return attribution.overcounted_runs(runs.eligible_runs(s.test_runs, s.test_executions, config), s, config)


def pass_rate_drivers(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """How much each test moved the overall pass rate since the window before the last one."""
    length = dt.timedelta(days=config.window_days + 1)
    both = DashboardFilter(start=config.window_start - length, end=config.as_of)
    return attribution.pass_rate_drivers(stored_form_fact(spark, source_dir, "test", config, both), config)


def bug_backlog_history(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Open product bugs and those out of SLA per day and by the priority they had then."""
    s = _sources(spark, source_dir)
    return attribution.bug_backlog_history(s.issues, s.issue_changelog, config)


def retry_recovery(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Per test, how often a re-run rescues a failure."""
    return history.retry_recovery(_sources(spark, source_dir).test_runs, load_run_retries(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Distinct eligible runs per ingestion delay, flagging delays beyond the look-back."""
    return audits.late_arrivals(_eligible(spark, source_dir, config), config.lookback_days)


def failure_streaks(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Consecutive failing days per test method and app platform."""
    return trends.failure_streaks(_eligible(spark, source_dir, config))


def flaky_tests(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Tests that both passed and failed on one build and app platform, with their failure share."""
    return trends.flaky_tests(_eligible(spark, source_dir, config))


def regression_onset(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Builds on which a test started failing on an app platform after passing on the previous build."""
    return trends.regression_onset(_eligible(spark, source_dir, config))


def platform_parity(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Tests passing on some app platforms and only failing on others for the same build."""
    return trends.platform_parity(_eligible(spark, source_dir, config))


def regression_suite(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """A short list of tests that together would have caught every known product bug."""
    return regression.regression_suite(regression.caught_bugs(stored_form_fact(spark, source_dir, "test", config)))


def ticket_clusters(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Tests linked through shared tickets, clustered to closure."""
    return trends.ticket_clusters(stored_form_fact(spark, source_dir, "test", config))


# Streaming ---------------------------------------------------------------------------------------------

def streaming_run_rollup(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Primary-branch rollup kept current by a stream over the run files (resumes from its checkpoint)."""
    return streaming.streaming_run_rollup(spark, source_dir, _store_root(spark, source_dir), config)


def streaming_daily_pass_rate(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Daily distinct-run pass rate per app platform, maintained by a stream."""
    return streaming.streaming_daily_pass_rate(spark, source_dir, _store_root(spark, source_dir), config)


def streaming_run_dedup(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Each run id published once, with its copy statistics, maintained by a stream."""
    return streaming.streaming_run_dedup(spark, source_dir, _store_root(spark, source_dir))


def streaming_ticket_first_seen(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """First appearance of each ticket on incoming runs, maintained by a stream."""
    return streaming.streaming_ticket_first_seen(spark, source_dir, _store_root(spark, source_dir))


def streaming_broken_tests(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Tests that have only failed since their last pass, maintained by a stream that also tells when each broke or recovered."""
    return broken_tests.streaming_broken_tests(spark, source_dir, _store_root(spark, source_dir), config)


# Approximate tiles ----------------------------------------------------------------------------------

def approx_distinct_tests_by_lob(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Estimated distinct tests per line of business (sketch, exact for small LOBs)."""
    return approx.approx_distinct_tests_by_lob(stored_form_fact(spark, source_dir, "test", config))


def approx_distinct_runs_by_build(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Estimated distinct runs per build version over all raw runs."""
    return approx.approx_distinct_runs_by_build(_sources(spark, source_dir).test_runs)


def approx_pass_rate_quantiles(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG,
                               flt: DashboardFilter | None = None) -> DataFrame:
    """Approximate quantiles of per-test pass rate over the last 30 days."""
    return approx.approx_pass_rate_quantiles(_test_window(spark, source_dir, config, flt))


def approx_top_failing_tests(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """The 20 test methods with the most failed eligible runs."""
    return approx.approx_top_failing_tests(_eligible(spark, source_dir, config))


# Triage help -------------------------------------------------------------------------------------------

def sampled_failures_for_triage(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Up to 25 untriaged failed runs per line of business, drawn uniformly with a fixed seed."""
    s = _sources(spark, source_dir)
    return triage.sampled_failures_for_triage(runs.eligible_runs(s.test_runs, s.test_executions, config),
                                              s.method_catalog)


def triage_category_model(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Train on triaged failed runs (80/20 hold-out, stored model) and predict untriaged ones."""
    rows = checkpointed(triage.triage_training_rows(_eligible(spark, source_dir, config)))
    root = _store_root(spark, source_dir)
    trained = triage.train_triage_model(rows, model_path=f"{root}/models/triage_category")
    store.append_log(spark, root, [(
        "triage_model", dt.datetime.now(dt.timezone.utc), 0, "success",
        f"holdout_accuracy={trained.holdout_accuracy:.4f} majority_share={trained.majority_share:.4f}",
    )])
    return triage.predict_triage(trained.model, rows)


def failure_risk(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG, held_out_days: int = 7) -> DataFrame:
    """Every test and platform by its chance to fail the next run, riskiest first.

    The last ``held_out_days`` days measure how well risks learned before them
    rank failed above passed runs; the figure goes to the refresh log with the
    folder of the stored risks, which are learned from all days.
    """
    finished = checkpointed(risk.finished_runs(_eligible(spark, source_dir, config)))
    tried, quality = risk.hold_out_quality(finished, config.as_of - dt.timedelta(days=held_out_days - 1))
    root = _store_root(spark, source_dir)
    path = f"{root}/models/failure_risk-{uuid.uuid4().hex}"
    risk.learn_failure_risk(finished).write.parquet(path)
    store.append_log(spark, root, [(
        "failure_risk", dt.datetime.now(dt.timezone.utc), 0, "success", f"ranking={quality} failed_runs={tried} risks={path}")])
    return risk.riskiest_first(spark.read.parquet(path))


def ticket_suggestion(spark: SparkSession, source_dir: str, config: ReportConfig = CONFIG) -> DataFrame:
    """Most likely existing issue for each untriaged failed run, from past ticketed failures."""
    s = _sources(spark, source_dir)
    return triage.ticket_suggestion(runs.eligible_runs(s.test_runs, s.test_executions, config),
                                    s.issue_changelog, s.issues)


JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: fn for name, fn in list(globals().items())
    if callable(fn) and getattr(fn, "__module__", None) == __name__ and not name.startswith("_")
    and name not in ("stored_form_fact", "stored_form_facts")
}
