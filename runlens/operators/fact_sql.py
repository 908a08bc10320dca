"""Reference SQL for the fact pipeline, used by the tests as an independent check.

The statements are plain DuckDB SQL over the source tables registered as
views under their table names.  They restate the pipeline's rules the way a
warehouse query would (two left joins per ticket, ``NOT IN`` subqueries, a
window dense rank over the fact rows) so that a misreading in the DataFrame
code does not silently repeat itself here.
"""

from __future__ import annotations

from runlens.config import default_bundles

_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"
_BUNDLES = ", ".join(f"'{b}'" for b in default_bundles())


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


_ROLLUP_KEYS = (
    "exe_date, build_version, {name}, automation_lob, platform, framework_type, pipeline, app_name, "
    "app_platform, os_version, result, state, failure_category_l1, failure_category_l1_triaged, "
    "failure_category_l2, bug_id, method_type"
)

_MEASURES = """
    CAST(count(DISTINCT run_id) AS BIGINT) AS no_of_runs,
    CAST(count(DISTINCT CASE WHEN result = 'PASSED' THEN run_id END) AS BIGINT) AS no_of_passed_runs,
    CAST(count(DISTINCT CASE WHEN lower(failure_category_l1) = 'infra_dl'
                              OR lower(failure_category_l1_triaged) = 'infra_dl' THEN run_id END) AS BIGINT) AS dl_failures,
    CAST(count(DISTINCT CASE WHEN lower(failure_category_l1) = 'infra'
                              OR (failure_category_l1 = 'TC' AND lower(failure_category_l1_triaged) = 'infra')
                         THEN run_id END) AS BIGINT) AS no_of_infra_runs,
    CAST(count(DISTINCT CASE WHEN failure_category_l1 = 'TC' AND lower(failure_category_l1_triaged) = 'infra'
                         THEN run_id END) AS BIGINT) AS no_of_masked_infra_runs"""

# Eligible runs: final retries of release builds in allowed bundles, from
# automatically triggered, non-aborted appium executions, not evicted, created
# on or after 2025-01-01 (UTC).
ELIGIBLE_RUNS_CTE = f"""
eligible AS (
  SELECT r.*,
         DATE '1970-01-01' + CAST(floor(r.created_at / 86400000) AS INTEGER) AS exe_date,
         upper(r.app_name) || ' ' || upper(r.platform) AS app_platform
  FROM test_runs r
  JOIN test_executions e ON r.execution_id = e.execution_id
  WHERE r.is_final_retry_group = true
    AND e.state IS NOT NULL AND e.state <> 'aborted'
    AND r.framework_type = 'appium'
    AND e.trigger_by = 'auto-trigger'
    AND r.test_bundle_name IN ({_BUNDLES})
    AND lower(r.failure_category_l2) <> 'evicted'
    AND r.created_at IS NOT NULL
    AND DATE '1970-01-01' + CAST(floor(r.created_at / 86400000) AS INTEGER) >= DATE '2025-01-01'
    AND (r.build_version LIKE '%10000%' OR r.build_version LIKE '%10001%' OR r.build_version LIKE '%10002%'
         OR r.build_version LIKE '%10003%' OR r.build_version LIKE '%10004%')
)"""

ELIGIBLE_RUNS_SQL = f"WITH {ELIGIBLE_RUNS_CTE}\nSELECT * FROM eligible"


def _branches_cte(source: str) -> str:
    return f"""
branches AS (
  SELECT e.*, m.lob AS automation_lob, m.scenario_name AS scenarioname, 'primary' AS method_type
  FROM {source} e
  LEFT JOIN method_catalog m ON {_trim('e.test_method')} = {_trim('m.automation_name')}
  UNION ALL
  SELECT e.*, f.automation_lob AS automation_lob, c.scenarioname AS scenarioname, 'secondary' AS method_type
  FROM {source} e
  LEFT JOIN case_catalog c ON {_trim('e.test_method')} = {_trim('c.automation_name')}
                          AND lower(e.platform) = lower(c.platform)
  LEFT JOIN feature_catalog f ON c.scenarioname = f.feature
  WHERE TRY_CAST(e.ingest_date AS DATE) >= DATE '2025-03-27'
)"""


TEST_ROLLUP_CTES = f"""{ELIGIBLE_RUNS_CTE},
{_branches_cte('eligible')},
rollup AS (
  SELECT exe_date, build_version, test_method AS test_case, automation_lob, platform, framework_type,
         pipeline, app_name, app_platform, os_version, result, state, failure_category_l1,
         failure_category_l1_triaged, failure_category_l2, ticket_id AS bug_id, method_type,
         array_to_string(list_sort(list(run_id)), ', ') AS run_uuids,{_MEASURES}
  FROM branches
  GROUP BY ALL
)"""

SCENARIO_ROLLUP_CTES = f"""{ELIGIBLE_RUNS_CTE},
eligible_kept AS (
  SELECT * FROM eligible WHERE test_method NOT IN (SELECT test_method FROM excluded_methods)
),
{_branches_cte('eligible_kept')},
rollup AS (
  SELECT exe_date, build_version, scenarioname, automation_lob, platform, framework_type,
         pipeline, app_name, app_platform, os_version, result, state, failure_category_l1,
         failure_category_l1_triaged, failure_category_l2, ticket_id AS bug_id, method_type,{_MEASURES}
  FROM branches
  GROUP BY ALL
)"""

TEST_RUN_ROLLUP_SQL = f"WITH {TEST_ROLLUP_CTES}\nSELECT * FROM rollup"
SCENARIO_RUN_ROLLUP_SQL = f"WITH {SCENARIO_ROLLUP_CTES}\nSELECT * FROM rollup"

# Tracked issues and their label flags.
ISSUE_FLAGS_CTE = """
labelled AS (
  SELECT *, array_to_string(labels, ',') AS lbl FROM issues
),
issue_flag_rows AS (
  SELECT issue_id, issue_key, project_id, issue_type, status, priority, created, resolution_date,
    CASE WHEN (lbl LIKE '%#E2EProductBug%' OR lbl LIKE '%E2EUserWorkFlowProductBug%')
              AND lbl LIKE '%E2EAutomation%' THEN 1 ELSE 0 END AS pb_flag,
    CASE WHEN lbl LIKE '%E2EPotentialPB%' AND lbl LIKE '%E2EAutomation%' THEN 1 ELSE 0 END AS ppb_flag,
    CASE WHEN (lbl LIKE '%E2EProductFlowChange%' OR lbl LIKE '%E2EUserWorkFlowProductFlowChange%'
               OR lbl LIKE '%#E2EMetesDelay%') AND lbl LIKE '%E2EAutomation%' THEN 1 ELSE 0 END AS pfc_flag,
    CASE WHEN lbl LIKE '%E2ETestScript%' AND lbl LIKE '%E2EAutomation%' THEN 1 ELSE 0 END AS ts_flag,
    CASE WHEN lbl LIKE '%#E2EFramework%' THEN 1 ELSE 0 END AS fw_flag,
    CASE WHEN lbl LIKE '%E2EMaskedInfra%' AND lbl LIKE '%E2EAutomation%' THEN 1 ELSE 0 END AS mi_flag,
    CASE WHEN (lbl LIKE '%E2EStudio%' OR lbl LIKE '%E2EDeviceinfra%' OR lbl LIKE '%E2E-EmulatorInfra%'
               OR lbl LIKE '%E2ETestInfra%' OR lbl LIKE '%Needs-CAP-Attention%')
              AND lbl LIKE '%E2EAutomation%' THEN 1 ELSE 0 END AS infra_flag,
    CASE WHEN lbl LIKE '%#E2EAlways%' THEN 'Always'
         WHEN lbl LIKE '%#E2EIntermittent%' THEN 'Intermittent'
         WHEN lbl LIKE '%#E2EOneTime%' THEN 'One time' END AS frequency,
    CASE WHEN lbl LIKE '%#E2EPFC_Flowchange%' THEN 'Flow Change'
         WHEN lbl LIKE '%#E2EPFC_Identifier%' THEN 'Identifier' ELSE 'Others' END AS pfc_kind
  FROM labelled
  WHERE lbl LIKE '%E2EProductBug%' OR lbl LIKE '%E2EProductFlowChange%' OR lbl LIKE '%E2ETestScript%'
     OR lbl LIKE '%E2EStudio%' OR lbl LIKE '%E2EDeviceinfra%' OR lbl LIKE '%E2E-EmulatorInfra%'
     OR lbl LIKE '%E2ETestInfra%' OR lbl LIKE '%E2EUserFunnel%' OR lbl LIKE '%E2EWeb%'
     OR lbl LIKE '%E2ELocalization%' OR lbl LIKE '%E2EUserWorkFlow%' OR lbl LIKE '%E2EAutomation%'
     OR lbl LIKE '%E2EProductSafetyAndInsuranceSpecific%' OR lbl LIKE '%#E2EMetesDelay%'
     OR lbl LIKE '%#E2EOutOfRotation%' OR lbl LIKE '%#E2EMaskedInfra%' OR lbl LIKE '%#E2EFramework%'
     OR lbl LIKE '%Needs-CAP-Attention%'
)"""

ISSUE_FLAGS_SQL = f"WITH {ISSUE_FLAGS_CTE}\nSELECT * FROM issue_flag_rows"

TICKET_RESOLUTION_SQL = f"""
WITH tickets AS (
  SELECT DISTINCT ticket_id, upper({_trim('ticket_id')}) AS t FROM test_runs WHERE ticket_id IS NOT NULL
),
former AS (
  SELECT DISTINCT t.ticket_id, c.issue_id FROM tickets t
  JOIN issue_changelog c ON c.field_name = 'Key' AND {_trim('c.old_value')} = t.t AND t.t <> ''
),
cur AS (
  SELECT DISTINCT t.ticket_id, i.issue_id FROM tickets t
  JOIN issues i ON {_trim('i.issue_key')} = t.t AND t.t <> ''
  WHERE t.ticket_id NOT IN (SELECT ticket_id FROM former)
)
SELECT ticket_id, issue_id, 'former' AS matched_by FROM former
UNION ALL
SELECT ticket_id, issue_id, 'current' FROM cur
UNION ALL
SELECT ticket_id, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR) FROM tickets
WHERE ticket_id NOT IN (SELECT ticket_id FROM former) AND ticket_id NOT IN (SELECT ticket_id FROM cur)
"""


def _chain(name: str, rollup_ctes: str, exclude_after_rollup: bool) -> str:
    exclusion = f"AND t.{name} NOT IN (SELECT test_method FROM excluded_methods)" if exclude_after_rollup else ""
    return f"""{rollup_ctes},
{ISSUE_FLAGS_CTE},
kept AS (
  SELECT * FROM rollup t
  WHERE NOT EXISTS (SELECT 1 FROM holidays h WHERE TRY_CAST(h.holiday_date AS DATE) = t.exe_date)
    {exclusion}
    AND t.automation_lob IS NOT NULL AND t.automation_lob <> 'Localization'
),
enriched AS (
  SELECT t.*, coalesce(cl.issue_id, iss.issue_id) AS issue_id,
         f.issue_key, f.status, f.priority, f.issue_type,
         f.created AS bug_creation_date, f.resolution_date AS bug_resolution_date,
         p.project_name, p.project_category_name, pc.no_of_platforms,
         f.pb_flag, f.ppb_flag, f.pfc_flag, f.ts_flag, f.fw_flag, f.mi_flag, f.infra_flag,
         f.frequency, f.pfc_kind
  FROM kept t
  LEFT JOIN issue_changelog cl ON cl.field_name = 'Key' AND {_trim('cl.old_value')} = upper({_trim('t.bug_id')})
  LEFT JOIN issues iss ON {_trim('iss.issue_key')} = upper({_trim('t.bug_id')})
  LEFT JOIN issue_flag_rows f ON f.issue_id = coalesce(cl.issue_id, iss.issue_id)
  LEFT JOIN projects p ON p.project_id = f.project_id
  LEFT JOIN issue_platform_counts pc ON pc.issue_key = f.issue_key
),
classified AS (
  SELECT *,
    CASE WHEN pb_flag = 1 AND no_of_infra_runs = 0 THEN 'Product Bugs'
         WHEN ppb_flag = 1 AND no_of_infra_runs = 0 THEN 'Potential Product Bugs'
         WHEN pfc_flag = 1 AND no_of_infra_runs = 0 THEN 'Product Flow Changes'
         WHEN ts_flag = 1 AND no_of_infra_runs = 0 AND lower(issue_type) = 'bug' THEN 'Test Script Failures'
         WHEN mi_flag = 1 THEN 'Masked Infra'
         WHEN fw_flag = 1 THEN 'Framework Tickets'
         WHEN result = 'FAILED' AND (bug_id IS NULL OR bug_id = '') AND no_of_infra_runs = 0 THEN 'Not triaged'
         WHEN result = 'FAILED' AND bug_id IS NOT NULL AND bug_id <> '' AND no_of_infra_runs = 0
              AND infra_flag = 0 THEN 'Others'
         ELSE 'NA' END AS bug_type,
    CASE WHEN pb_flag = 1 AND frequency IS NOT NULL THEN frequency ELSE 'NA' END AS pb_bug_type,
    CASE WHEN pfc_flag = 1 THEN pfc_kind ELSE 'NA' END AS pfc_bug_type,
    CASE WHEN (pb_flag = 1 OR pfc_flag = 1) AND frequency IS NOT NULL THEN frequency ELSE '' END AS occurence
  FROM enriched
),
categorised AS (
  SELECT *,
    CASE WHEN bug_type = 'NA' AND pb_bug_type <> 'NA' THEN 'Product Bugs'
         WHEN bug_type = 'NA' AND pfc_bug_type <> 'NA' THEN 'Product Flow Changes'
         WHEN failure_category_l1 IN ('INFRA', 'infra') THEN 'Infra'
         WHEN lower(failure_category_l1) = 'tc' AND lower(failure_category_l1_triaged) = 'infra' THEN 'Masked Infra'
         WHEN bug_type IN ('Product Bugs', 'Product Flow Changes', 'Potential Product Bugs',
                           'Test Script Failures', 'Framework Tickets') THEN bug_type
         WHEN bug_type = 'Others' AND lower(failure_category_l1) <> 'infra_dl'
              AND lower(failure_category_l1_triaged) <> 'infra_dl' THEN 'Unclassified'
         WHEN bug_type = 'Others' AND lower(failure_category_l1) = 'tc' THEN 'Unclassified'
         WHEN bug_type = 'NA' AND lower(failure_category_l1) = 'tc' AND failure_category_l1_triaged = ''
              THEN 'Unclassified'
         WHEN bug_type = 'Masked Infra' AND lower(failure_category_l1) = 'tc'
              AND lower(failure_category_l1_triaged) NOT IN ('infra', 'infra_dl') THEN 'Unclassified'
         WHEN lower(failure_category_l1) = 'infra_dl' OR lower(failure_category_l1_triaged) = 'infra_dl'
              THEN 'DL Failures'
         WHEN result = 'FAILED' THEN 'Unclassified'
         ELSE 'NA' END AS l1_category
  FROM classified
),
fact AS (
  SELECT *,
    CAST(dense_rank() OVER (PARTITION BY app_platform, automation_lob ORDER BY exe_date DESC) AS INTEGER) AS rnk,
    (epoch_us(CASE WHEN status = 'Closed' THEN bug_resolution_date
                   ELSE TIMESTAMPTZ '2025-03-31 00:00:00+00' END) - epoch_us(bug_creation_date))
      // 86400000000 AS age
  FROM categorised
)"""


_ENRICHED_COLUMNS = (
    "issue_id, issue_key, status, priority, issue_type, bug_creation_date, bug_resolution_date, "
    "project_name, project_category_name, no_of_platforms, pb_flag, ppb_flag, pfc_flag, ts_flag, "
    "fw_flag, mi_flag, infra_flag, frequency, pfc_kind"
)
_TAIL = (
    "issue_id, rnk, issue_key, status, priority, bug_creation_date, bug_resolution_date, project_name, "
    "project_category_name, age, bug_type, pb_bug_type, pfc_bug_type, occurence, no_of_platforms, l1_category"
)
_MEASURE_NAMES = "no_of_runs, no_of_passed_runs, dl_failures, no_of_infra_runs, no_of_masked_infra_runs"

TEST_FACT_CTES = _chain("test_case", TEST_ROLLUP_CTES, exclude_after_rollup=True)
SCENARIO_FACT_CTES = _chain("scenarioname", SCENARIO_ROLLUP_CTES, exclude_after_rollup=False)

_TEST_KEYS = _ROLLUP_KEYS.format(name="test_case")
_SCENARIO_KEYS = _ROLLUP_KEYS.format(name="scenarioname")

ENRICHED_TEST_ROWS_SQL = (
    f"WITH {TEST_FACT_CTES}\nSELECT {_TEST_KEYS}, run_uuids, {_MEASURE_NAMES}, {_ENRICHED_COLUMNS} FROM enriched"
)
CLASSIFIED_TEST_ROWS_SQL = (
    f"WITH {TEST_FACT_CTES}\nSELECT {_TEST_KEYS}, run_uuids, {_MEASURE_NAMES}, {_ENRICHED_COLUMNS}, "
    "bug_type, pb_bug_type, pfc_bug_type, occurence FROM classified"
)
L1_CATEGORY_ROWS_SQL = (
    f"WITH {TEST_FACT_CTES}\nSELECT {_TEST_KEYS}, run_uuids, {_MEASURE_NAMES}, {_ENRICHED_COLUMNS}, "
    "bug_type, pb_bug_type, pfc_bug_type, occurence, l1_category FROM categorised"
)
TEST_FACT_SQL = f"WITH {TEST_FACT_CTES}\nSELECT {_TEST_KEYS}, run_uuids, {_MEASURE_NAMES}, {_TAIL} FROM fact"
SCENARIO_FACT_SQL = f"WITH {SCENARIO_FACT_CTES}\nSELECT {_SCENARIO_KEYS}, {_MEASURE_NAMES}, {_TAIL} FROM fact"

_STORED = (
    "exe_date, build_version, {name}, automation_lob, method_type, app_platform, os_version, result, "
    "no_of_runs, no_of_passed_runs, no_of_infra_runs, dl_failures, bug_id, CAST(issue_id AS VARCHAR) AS issue_id, "
    "issue_key, status, priority, bug_creation_date, bug_resolution_date, project_name, project_category_name, "
    "bug_type, pb_bug_type, pfc_bug_type, occurence, no_of_masked_infra_runs, l1_category"
)

# Both facts in their stored 27-column form, as CTEs ``test_fact`` and
# ``scenario_fact`` for the report statements to build on.
STORED_FACTS_CTES = (
    "WITH test_fact AS (WITH " + TEST_FACT_CTES + f"\nSELECT {_STORED.format(name='test_case')} FROM fact),\n"
    "scenario_fact AS (WITH " + SCENARIO_FACT_CTES + f"\nSELECT {_STORED.format(name='scenarioname')} FROM fact)"
)
STORED_TEST_FACT_SQL = STORED_FACTS_CTES + "\nSELECT * FROM test_fact"
STORED_SCENARIO_FACT_SQL = STORED_FACTS_CTES + "\nSELECT * FROM scenario_fact"
