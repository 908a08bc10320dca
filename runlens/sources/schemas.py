"""Declared schemas of the source tables and the stored tables.

Sources are always read with these schemas, never inferred, so a new file
with a drifted type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, TS, D, I = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType(), T.DateType(), T.IntegerType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TEST_RUNS = _struct(
    ("run_id", S), ("execution_id", S), ("created_at", L), ("ingest_date", S),
    ("build_version", S), ("test_method", S), ("test_bundle_name", S), ("platform", S),
    ("app_name", S), ("os_version", S), ("framework_type", S), ("pipeline", S),
    ("state", S), ("result", S), ("failure_category_l1", S),
    ("failure_category_l1_triaged", S), ("failure_category_l2", S), ("ticket_id", S),
    ("is_final_retry_group", B),
)
TEST_EXECUTIONS = _struct(("execution_id", S), ("state", S), ("trigger_by", S))
METHOD_CATALOG = _struct(("automation_name", S), ("scenario_name", S), ("lob", S))
CASE_CATALOG = _struct(("automation_name", S), ("platform", S), ("scenarioname", S))
FEATURE_CATALOG = _struct(("feature", S), ("automation_lob", S))
ISSUES = _struct(
    ("issue_id", L), ("issue_key", S), ("project_id", L), ("issue_type", S), ("status", S),
    ("priority", S), ("created", TS), ("resolution_date", TS), ("labels", T.ArrayType(S, True)),
)
ISSUE_CHANGELOG = _struct(("issue_id", L), ("field_name", S), ("old_value", S), ("changed_at", TS))
PROJECTS = _struct(("project_id", L), ("project_key", S), ("project_name", S), ("project_category_name", S))
ISSUE_PLATFORM_COUNTS = _struct(("issue_key", S), ("no_of_platforms", L))
HOLIDAYS = _struct(("holiday_date", S))
EXCLUDED_METHODS = _struct(("test_method", S))
RUN_RETRIES = _struct(("run_id", S), ("retried_run_id", S))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "test_runs": TEST_RUNS,
    "test_executions": TEST_EXECUTIONS,
    "method_catalog": METHOD_CATALOG,
    "case_catalog": CASE_CATALOG,
    "feature_catalog": FEATURE_CATALOG,
    "issues": ISSUES,
    "issue_changelog": ISSUE_CHANGELOG,
    "projects": PROJECTS,
    "issue_platform_counts": ISSUE_PLATFORM_COUNTS,
    "holidays": HOLIDAYS,
    "excluded_methods": EXCLUDED_METHODS,
}

# The 17 grouping keys of the distinct-run rollup; NAME_KEY is replaced by the
# grain's name column (test_case or scenarioname).
NAME_KEY = "__name__"
ROLLUP_KEYS = (
    "exe_date", "build_version", NAME_KEY, "automation_lob", "platform", "framework_type",
    "pipeline", "app_name", "app_platform", "os_version", "result", "state",
    "failure_category_l1", "failure_category_l1_triaged", "failure_category_l2", "bug_id",
    "method_type",
)
MEASURES = ("no_of_runs", "no_of_passed_runs", "dl_failures", "no_of_infra_runs", "no_of_masked_infra_runs")

GRAIN_NAME = {"test": "test_case", "scenario": "scenarioname"}


def rollup_keys(grain: str) -> list[str]:
    name = GRAIN_NAME[grain]
    return [name if k == NAME_KEY else k for k in ROLLUP_KEYS]


def built_fact_columns(grain: str) -> list[str]:
    """Columns of a freshly built fact, in order (39 at test grain, 38 at scenario grain)."""
    cols = rollup_keys(grain)
    if grain == "test":
        cols.append("run_uuids")
    cols += list(MEASURES)
    cols += [
        "issue_id", "rnk", "issue_key", "status", "priority", "bug_creation_date",
        "bug_resolution_date", "project_name", "project_category_name", "age", "bug_type",
        "pb_bug_type", "pfc_bug_type", "occurence", "no_of_platforms", "l1_category",
    ]
    return cols


def stored_fact_schema(grain: str, with_load_time: bool = True) -> T.StructType:
    """The 27 stored data columns of a fact table, plus its load timestamp."""
    cols = [
        ("exe_date", D), ("build_version", S), (GRAIN_NAME[grain], S), ("automation_lob", S),
        ("method_type", S), ("app_platform", S), ("os_version", S), ("result", S),
        ("no_of_runs", L), ("no_of_passed_runs", L), ("no_of_infra_runs", L), ("dl_failures", L),
        ("bug_id", S), ("issue_id", S), ("issue_key", S), ("status", S), ("priority", S),
        ("bug_creation_date", TS), ("bug_resolution_date", TS), ("project_name", S),
        ("project_category_name", S), ("bug_type", S), ("pb_bug_type", S), ("pfc_bug_type", S),
        ("occurence", S), ("no_of_masked_infra_runs", L), ("l1_category", S),
    ]
    if with_load_time:
        cols.append(("last_updated", TS))
    return _struct(*cols)


REFRESH_LOG = _struct(
    ("refresh_type", S), ("refresh_timestamp", TS), ("rows_processed", L), ("status", S), ("details", S),
)
