"""Every query with a reference SQL statement returns exactly the statement's rows (as a multiset)."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from runlens.operators import attribution_sql as AS
from runlens.operators import fact_sql as FS
from runlens.operators import history_sql as HS
from runlens.operators import report_sql as RS
from runlens.plans import jobs

CASES = {
    "eligible_runs": FS.ELIGIBLE_RUNS_SQL,
    "test_run_rollup": FS.TEST_RUN_ROLLUP_SQL,
    "scenario_run_rollup": FS.SCENARIO_RUN_ROLLUP_SQL,
    "ticket_resolution": FS.TICKET_RESOLUTION_SQL,
    "issue_flags": FS.ISSUE_FLAGS_SQL,
    "enriched_test_rows": FS.ENRICHED_TEST_ROWS_SQL,
    "classified_test_rows": FS.CLASSIFIED_TEST_ROWS_SQL,
    "l1_category_rows": FS.L1_CATEGORY_ROWS_SQL,
    "build_test_fact": FS.TEST_FACT_SQL,
    "build_scenario_fact": FS.SCENARIO_FACT_SQL,
    "filtered_test_fact": RS.FILTERED_TEST_FACT_SQL,
    "kpi_summary": RS.KPI_SUMMARY_SQL,
    "kpi_run_totals": RS.KPI_RUN_TOTALS_SQL,
    "kpi_failure_counts": RS.KPI_FAILURE_COUNTS_SQL,
    "kpi_subtype_counts": RS.KPI_SUBTYPE_COUNTS_SQL,
    "kpi_coverage": RS.KPI_COVERAGE_SQL,
    "pass_rate_by_lob": RS.PASS_RATE_BY_LOB_SQL,
    "pass_rate_by_app_platform": RS.PASS_RATE_BY_APP_PLATFORM_SQL,
    "scenario_breakdown": RS.SCENARIO_BREAKDOWN_SQL,
    "scenario_breakdown_page": RS.SCENARIO_BREAKDOWN_PAGE_SQL,
    "test_breakdown": RS.TEST_BREAKDOWN_SQL,
    "test_breakdown_page": RS.TEST_BREAKDOWN_PAGE_SQL,
    "bug_report": RS.BUG_REPORT_SQL,
    "bug_report_page": RS.BUG_REPORT_PAGE_SQL,
    "sla_breach_by_project": RS.SLA_BREACH_BY_PROJECT_SQL,
    "release_browser": RS.RELEASE_BROWSER_SQL,
    "release_browser_last_page": RS.RELEASE_BROWSER_LAST_PAGE_SQL,
    "cross_filtered_facets": RS.CROSS_FILTERED_FACETS_SQL,
    "global_facets": RS.GLOBAL_FACETS_SQL,
    "top_builds": RS.TOP_BUILDS_SQL,
    "scenario_names": RS.SCENARIO_NAMES_SQL,
    "test_names": RS.TEST_NAMES_SQL,
    "dimension_domains": RS.DIMENSION_DOMAINS_SQL,
    "date_extent": RS.DATE_EXTENT_SQL,
    "runs_by_release_bucket": RS.RUNS_BY_RELEASE_BUCKET_SQL,
    "daily_pass_rate": RS.DAILY_PASS_RATE_SQL,
    "failure_mix_by_lob": RS.FAILURE_MIX_BY_LOB_SQL,
    "latest_day_results": RS.LATEST_DAY_RESULTS_SQL,
    "ticket_impact": RS.TICKET_IMPACT_SQL,
    "open_ticket_sla": RS.OPEN_TICKET_SLA_SQL,
    "issue_key_history": RS.ISSUE_KEY_HISTORY_SQL,
    "catalog_conflicts": RS.CATALOG_CONFLICTS_SQL,
    "issue_quality_audit": RS.ISSUE_QUALITY_AUDIT_SQL,
    "duplicate_run_audit": RS.DUPLICATE_RUN_AUDIT_SQL,
    "uncataloged_methods": RS.UNCATALOGED_METHODS_SQL,
    "unknown_ticket_runs": RS.UNKNOWN_TICKET_RUNS_SQL,
    "late_arrivals": RS.LATE_ARRIVALS_SQL,
    "failure_streaks": RS.FAILURE_STREAKS_SQL,
    "flaky_tests": RS.FLAKY_TESTS_SQL,
    "regression_onset": RS.REGRESSION_ONSET_SQL,
    "platform_parity": RS.PLATFORM_PARITY_SQL,
    "validated_test_runs": RS.VALIDATED_TEST_RUNS_SQL,
    "streaming_run_rollup": RS.STREAMING_RUN_ROLLUP_SQL,
    "streaming_daily_pass_rate": RS.STREAMING_DAILY_PASS_RATE_SQL,
    "streaming_run_dedup": RS.STREAMING_RUN_DEDUP_SQL,
    "streaming_ticket_first_seen": RS.STREAMING_TICKET_FIRST_SEEN_SQL,
    "ticket_clusters": RS.TICKET_CLUSTERS_SQL,
    "release_readiness": HS.RELEASE_READINESS_SQL,
    "time_to_triage": HS.TIME_TO_TRIAGE_SQL,
    "retry_recovery": HS.RETRY_RECOVERY_SQL,
    "unreported_runs": HS.UNREPORTED_RUNS_SQL,
    "restated_results": HS.RESTATED_RESULTS_SQL,
    "recurring_closed_tickets": HS.RECURRING_CLOSED_TICKETS_SQL,
    "streaming_broken_tests": HS.BROKEN_TESTS_SQL,
    "rolling_test_coverage": HS.ROLLING_TEST_COVERAGE_SQL,
    "misattributed_tickets": AS.MISATTRIBUTED_TICKETS_SQL,
    "overcounted_runs": AS.OVERCOUNTED_RUNS_SQL,
    "pass_rate_drivers": AS.PASS_RATE_DRIVERS_SQL,
    "bug_backlog_history": AS.BUG_BACKLOG_HISTORY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck, sf_dir, name):
    assert_same_rows(jobs.JOBS[name](spark, sf_dir), duck, CASES[name])


def test_reference_sql_also_holds_on_the_odd_tables(spark, odd_duck, odd_dir):
    for name in ("build_test_fact", "build_scenario_fact", "kpi_summary", "cross_filtered_facets", "bug_report",
                 "release_readiness", "time_to_triage", "retry_recovery", "unreported_runs", "restated_results",
                 "recurring_closed_tickets", "misattributed_tickets", "overcounted_runs", "pass_rate_drivers",
                 "bug_backlog_history", "release_browser", "streaming_broken_tests",
                 "rolling_test_coverage"):
        assert_same_rows(jobs.JOBS[name](spark, odd_dir), odd_duck, CASES[name])
