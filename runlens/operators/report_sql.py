"""Reference SQL for the reports, audits and trends, used by the tests as an independent check.

Each statement is DuckDB SQL over the source tables registered as views
under their names; the stored facts are rebuilt inline from the fact
pipeline's reference SQL.  The dashboard window is 2025-03-01 to 2025-03-31
(as_of 2025-03-31 minus 30 days), always with ``no_of_runs > 0``.
"""

from __future__ import annotations

from runlens.operators.fact_sql import ELIGIBLE_RUNS_CTE, STORED_FACTS_CTES, TEST_FACT_CTES, TEST_ROLLUP_CTES, _trim

_WINDOW = "exe_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AND no_of_runs > 0"
_AS_OF = "TIMESTAMPTZ '2025-03-31 00:00:00+00'"


def _rate(x: str, d: str, places: int = 2) -> str:
    scale = 10 ** places
    return (
        f"(CASE WHEN CAST({d} AS BIGINT) > 0 THEN CAST((CAST({x} AS BIGINT) * {200 * scale} + CAST({d} AS BIGINT))"
        f" // (2 * CAST({d} AS BIGINT)) AS DOUBLE) / {scale} ELSE 0.0 END)"
    )


_W = f"""{STORED_FACTS_CTES},
test_w AS (SELECT * FROM test_fact WHERE {_WINDOW}),
scen_w AS (SELECT * FROM scenario_fact WHERE {_WINDOW})"""

FILTERED_TEST_FACT_SQL = f"""{STORED_FACTS_CTES}
SELECT * FROM test_fact
WHERE no_of_runs > 0 AND exe_date >= DATE '2025-03-01'
  AND (build_version ILIKE '%10003%' OR build_version ILIKE '%10004%')
  AND automation_lob IN ('Checkout', 'Payments')
  AND app_platform IN ('SHOPPER ANDROID', 'SHOPPER IOS')"""

_KPI_COUNTS = f"""{_W},
c AS (
  SELECT
    CAST(coalesce(sum(no_of_runs), 0) AS BIGINT) AS runs,
    CAST(coalesce(sum(no_of_passed_runs), 0) AS BIGINT) AS passed_runs,
    CAST(coalesce(sum(dl_failures), 0) AS BIGINT) AS dl_failures,
    CAST(coalesce(sum(CASE WHEN l1_category IN ('Infra', 'Masked Infra') THEN no_of_runs END), 0) AS BIGINT)
      AS infra_runs_new,
    CAST(count(*) FILTER (WHERE l1_category = 'Infra') AS BIGINT) AS only_infra,
    CAST(count(*) FILTER (WHERE l1_category = 'Masked Infra') AS BIGINT) AS no_of_masked_infra_runs,
    CAST(count(*) FILTER (WHERE bug_type IN ('Product Bugs', 'Potential Product Bugs')
                             OR l1_category IN ('Product Bugs', 'Potential Product Bugs')) AS BIGINT) AS product_bugs,
    CAST(count(*) FILTER (WHERE bug_type = 'Potential Product Bugs'
                             OR l1_category = 'Potential Product Bugs') AS BIGINT) AS ppb_failures,
    CAST(count(*) FILTER (WHERE bug_type = 'Product Flow Changes'
                             OR l1_category = 'Product Flow Changes') AS BIGINT) AS pc_failure,
    CAST(count(*) FILTER (WHERE bug_type = 'Not triaged' AND coalesce(dl_failures, 0) = 0) AS BIGINT) AS u1,
    CAST(count(*) FILTER (WHERE l1_category = 'Unclassified') AS BIGINT) AS unclassified_failure,
    CAST(count(*) FILTER (WHERE bug_type = 'Test Script Failures') AS BIGINT) AS t_script_failure,
    CAST(count(*) FILTER (WHERE bug_type = 'Framework Tickets') AS BIGINT) AS frame_failures,
    CAST(count(*) FILTER (WHERE pb_bug_type = 'One time') AS BIGINT) AS one_time,
    CAST(count(*) FILTER (WHERE pb_bug_type = 'Intermittent') AS BIGINT) AS intermittent,
    CAST(count(*) FILTER (WHERE pb_bug_type = 'Always') AS BIGINT) AS always,
    CAST(count(*) FILTER (WHERE pfc_bug_type = 'Flow Change') AS BIGINT) AS flow_change,
    CAST(count(*) FILTER (WHERE pfc_bug_type = 'Identifier') AS BIGINT) AS identifier,
    CAST(count(*) FILTER (WHERE pfc_bug_type = 'Others') AS BIGINT) AS others,
    CAST(count(DISTINCT test_case) AS BIGINT) AS total_features,
    CAST(count(DISTINCT occurence) AS BIGINT) AS occurrence,
    (SELECT CAST(count(DISTINCT scenarioname) AS BIGINT) FROM scen_w) AS tests
  FROM test_w
)"""

KPI_SUMMARY_SQL = f"""{_KPI_COUNTS}
SELECT runs, passed_runs, {_rate('passed_runs', 'runs')} AS pass_rate,
  runs - passed_runs AS fail, {_rate('runs - passed_runs', 'runs')} AS fail_rate,
  dl_failures, {_rate('dl_failures', 'runs')} AS dl_failures_p,
  infra_runs_new, {_rate('infra_runs_new', 'runs')} AS infra_runs_new_p,
  only_infra, {_rate('only_infra', 'runs')} AS only_infra_p,
  no_of_masked_infra_runs, {_rate('no_of_masked_infra_runs', 'runs')} AS no_of_masked_infra_runs_p,
  product_bugs, {_rate('product_bugs', 'runs')} AS pb_perc,
  ppb_failures, CASE WHEN tests > 0 THEN {_rate('ppb_failures', 'runs')} ELSE 0.0 END AS ppb_p,
  pc_failure, {_rate('pc_failure', 'runs')} AS pc_failure_p,
  u1, {_rate('u1', 'runs')} AS u1_p,
  unclassified_failure, {_rate('unclassified_failure', 'runs')} AS unclassified_failure_p,
  t_script_failure, {_rate('t_script_failure', 'total_features', 1)} AS t_script_failure_p,
  frame_failures, {_rate('frame_failures', 'total_features', 1)} AS frame_failures_p,
  one_time, {_rate('one_time', 'total_features')} AS one_time_p,
  intermittent, {_rate('intermittent', 'total_features')} AS intermittent_p,
  always, {_rate('always', 'total_features')} AS always_p,
  flow_change, {_rate('flow_change', 'total_features')} AS flow_change_p,
  identifier, {_rate('identifier', 'total_features')} AS identifier_p,
  others, {_rate('others', 'total_features')} AS others_p,
  total_features, total_features AS test_methods, tests, occurrence
FROM c"""


def _pass_rate_by(dim: str) -> str:
    return f"""{_W},
both_facts AS (
  SELECT {dim} AS dim, no_of_runs, no_of_passed_runs FROM test_w
  UNION ALL SELECT {dim}, no_of_runs, no_of_passed_runs FROM scen_w
),
g AS (
  SELECT dim, CAST(sum(no_of_runs) AS BIGINT) AS runs, CAST(sum(no_of_passed_runs) AS BIGINT) AS passed_runs
  FROM both_facts WHERE dim IS NOT NULL GROUP BY dim
)
SELECT dim AS {dim}, runs, passed_runs, {_rate('passed_runs', 'runs')} AS pass_rate, false AS is_total FROM g
UNION ALL
SELECT 'Grand total', CAST(sum(runs) AS BIGINT), CAST(sum(passed_runs) AS BIGINT),
  {_rate('sum(passed_runs)', 'sum(runs)')}, true FROM g HAVING count(*) > 0"""


PASS_RATE_BY_LOB_SQL = _pass_rate_by("automation_lob")
PASS_RATE_BY_APP_PLATFORM_SQL = _pass_rate_by("app_platform")


def _breakdown(name: str, source: str) -> str:
    return f"""breakdown AS (
  SELECT {name},
    CAST(count(*) FILTER (WHERE bug_id IS NOT NULL AND bug_id <> '') AS BIGINT) AS bugs,
    CAST(sum(no_of_runs) AS BIGINT) AS runs, CAST(sum(no_of_passed_runs) AS BIGINT) AS passed_runs,
    {_rate('sum(no_of_passed_runs)', 'sum(no_of_runs)')} AS pass_rate
  FROM {source} WHERE {name} IS NOT NULL GROUP BY {name}
)"""


SCENARIO_BREAKDOWN_SQL = f"{_W},\n{_breakdown('scenarioname', 'scen_w')}\nSELECT * FROM breakdown"
TEST_BREAKDOWN_SQL = f"{_W},\n{_breakdown('test_case', 'test_w')}\nSELECT * FROM breakdown"

SCENARIO_BREAKDOWN_PAGE_SQL = f"""{_W},
{_breakdown('scenarioname', 'scen_w')},
ordered AS (
  SELECT *, row_number() OVER (ORDER BY bugs DESC, pass_rate ASC, runs DESC, passed_runs DESC,
                                        scenarioname ASC) AS rn
  FROM breakdown
),
pg AS (SELECT * FROM ordered WHERE rn <= 10),
tot AS (SELECT CAST(count(*) AS BIGINT) AS n FROM breakdown)
SELECT scenarioname, bugs, runs, passed_runs, pass_rate, CAST(rn AS INTEGER) AS row_no, false AS is_total,
  tot.n AS total_scenarios, CAST((tot.n + 9) // 10 AS BIGINT) AS total_pages
FROM pg, tot
UNION ALL
SELECT 'Grand total', CAST(sum(bugs) AS BIGINT), CAST(sum(runs) AS BIGINT), CAST(sum(passed_runs) AS BIGINT),
  {_rate('sum(passed_runs)', 'sum(runs)')}, CAST(NULL AS INTEGER), true,
  (SELECT n FROM tot), (SELECT CAST((n + 9) // 10 AS BIGINT) FROM tot)
FROM pg HAVING count(*) > 0"""

TEST_BREAKDOWN_PAGE_SQL = f"""{_W},
{_breakdown('test_case', 'test_w')},
ordered AS (
  SELECT *, row_number() OVER (ORDER BY pass_rate DESC, bugs DESC, runs DESC, passed_runs DESC,
                                        test_case ASC) AS rn
  FROM breakdown
),
tot AS (SELECT CAST(count(*) AS BIGINT) AS n FROM breakdown)
SELECT test_case, bugs, runs, passed_runs, pass_rate, CAST(rn AS INTEGER) AS row_no,
  tot.n AS total_tests, CAST((tot.n + 19) // 20 AS BIGINT) AS total_pages
FROM ordered, tot WHERE rn <= 20"""

_SLA = """CASE
    WHEN (bug_type = 'Product Bugs' OR l1_category IN ('Infra', 'Masked Infra')) AND priority = 'P0' THEN 1
    WHEN (bug_type = 'Product Bugs' OR l1_category IN ('Infra', 'Masked Infra')) AND priority = 'P1' THEN 7
    WHEN (bug_type = 'Product Bugs' OR l1_category IN ('Infra', 'Masked Infra')) AND priority = 'P2' THEN 30
    WHEN (bug_type = 'Product Bugs' OR l1_category IN ('Infra', 'Masked Infra')) AND priority = 'P3' THEN 120
    WHEN (bug_type = 'Product Bugs' OR l1_category IN ('Infra', 'Masked Infra')) AND priority = 'P4' THEN 365
    WHEN bug_type = 'Product Flow Changes' THEN 14
  END"""

_BUG_ROWS = f"""bug_rows AS (
  SELECT *,
    (epoch_us(CASE WHEN status = 'Closed' THEN bug_resolution_date ELSE {_AS_OF} END)
      - epoch_us(bug_creation_date)) // 86400000000 AS age_days,
    {_SLA} AS sla
  FROM test_w WHERE bug_id IS NOT NULL AND bug_id <> ''
),
bug_report AS (
  SELECT
    CASE WHEN bug_id IS NULL OR bug_id = '' THEN 'N/A' ELSE bug_id END AS bug_id,
    CASE WHEN project_category_name IS NULL OR project_category_name = '' THEN 'N/A'
         ELSE project_category_name END AS project_category,
    CASE WHEN project_name IS NULL OR project_name = '' THEN 'N/A' ELSE project_name END AS jira_project,
    CASE WHEN build_version IS NULL OR build_version = '' THEN 'N/A' ELSE build_version END AS build_version,
    CASE WHEN occurence IS NULL OR occurence = '' THEN 'N/A' ELSE occurence END AS occurrence,
    CASE WHEN status IS NULL OR status = '' THEN 'Open' ELSE status END AS status,
    CASE WHEN priority IS NULL OR priority = '' THEN 'P1' ELSE priority END AS priority,
    CASE WHEN test_case IS NULL OR test_case = '' THEN 'N/A' ELSE test_case END AS test_case,
    CAST(coalesce(age_days, 0) AS BIGINT) AS age,
    CASE WHEN app_platform IS NULL OR app_platform = '' THEN 'android' ELSE app_platform END AS platform,
    l1_category,
    CASE WHEN age_days > sla THEN 'Y' ELSE 'N' END AS oosla,
    CAST(coalesce(no_of_runs, 0) AS BIGINT) AS failures
  FROM bug_rows
)"""

BUG_REPORT_SQL = f"{_W},\n{_BUG_ROWS}\nSELECT * FROM bug_report"

BUG_REPORT_PAGE_SQL = f"""{_W},
{_BUG_ROWS},
ordered AS (
  SELECT *, row_number() OVER (ORDER BY bug_id ASC NULLS FIRST, project_category ASC NULLS FIRST,
    jira_project ASC NULLS FIRST, build_version ASC NULLS FIRST, occurrence ASC NULLS FIRST,
    status ASC NULLS FIRST, priority ASC NULLS FIRST, test_case ASC NULLS FIRST, age ASC NULLS FIRST,
    platform ASC NULLS FIRST, l1_category ASC NULLS FIRST, oosla ASC NULLS FIRST,
    failures ASC NULLS FIRST) AS rn
  FROM bug_report
),
tot AS (SELECT CAST(count(*) AS BIGINT) AS n FROM bug_report)
SELECT bug_id, project_category, jira_project, build_version, occurrence, status, priority, test_case, age,
  platform, l1_category, oosla, failures, CAST(rn AS INTEGER) AS row_no, tot.n AS total_bugs,
  CAST((tot.n + 9) // 10 AS BIGINT) AS total_pages
FROM ordered, tot WHERE rn <= 10"""

SLA_BREACH_BY_PROJECT_SQL = f"""{_W},
{_BUG_ROWS}
SELECT jira_project, l1_category, CAST(count(*) AS BIGINT) AS fact_rows,
  CAST(count(DISTINCT bug_id) AS BIGINT) AS tickets,
  CAST(count(*) FILTER (WHERE oosla = 'Y') AS BIGINT) AS breached_rows,
  CAST(count(DISTINCT CASE WHEN oosla = 'Y' THEN bug_id END) AS BIGINT) AS breached_tickets,
  CAST(sum(failures) AS BIGINT) AS failures
FROM bug_report GROUP BY jira_project, l1_category"""

_BROWSER_ORDER = """ordered AS (
  SELECT *, row_number() OVER (ORDER BY exe_date DESC, build_version DESC, scenarioname ASC NULLS FIRST,
    automation_lob ASC NULLS FIRST, app_platform ASC NULLS FIRST, result ASC NULLS FIRST,
    bug_type ASC NULLS FIRST, method_type ASC NULLS FIRST, no_of_runs ASC NULLS FIRST,
    no_of_passed_runs ASC NULLS FIRST, issue_key ASC NULLS FIRST, status ASC NULLS FIRST,
    priority ASC NULLS FIRST, bug_creation_date ASC NULLS FIRST, no_of_infra_runs ASC NULLS FIRST) AS rn
  FROM matches
)"""

RELEASE_BROWSER_SQL = f"""{STORED_FACTS_CTES},
matches AS (
  SELECT exe_date, build_version, scenarioname, automation_lob, app_platform, result, bug_type, method_type,
         no_of_runs, no_of_passed_runs, issue_key, status, priority, bug_creation_date, no_of_infra_runs
  FROM scenario_fact
  WHERE result = 'FAILED' AND method_type = 'primary'
    AND (lower(scenarioname) LIKE '%checkout%' OR lower(bug_id) LIKE '%checkout%'
         OR lower(issue_key) LIKE '%checkout%')
),
{_BROWSER_ORDER},
tot AS (SELECT CAST(count(*) AS BIGINT) AS n FROM matches)
SELECT exe_date, build_version, scenarioname, automation_lob, app_platform, result, bug_type, method_type,
  no_of_runs, no_of_passed_runs, issue_key, status, priority, bug_creation_date, no_of_infra_runs,
  CAST(rn AS INTEGER) AS row_no, tot.n AS total, CAST((tot.n + 49) // 50 AS BIGINT) AS total_pages
FROM ordered, tot WHERE rn <= 50"""

RELEASE_BROWSER_LAST_PAGE_SQL = f"""{STORED_FACTS_CTES},
matches AS (
  SELECT exe_date, build_version, scenarioname, automation_lob, app_platform, result, bug_type, method_type,
         no_of_runs, no_of_passed_runs, issue_key, status, priority, bug_creation_date, no_of_infra_runs
  FROM scenario_fact
),
{_BROWSER_ORDER}
SELECT * RENAME (rn AS row_no) FROM ordered WHERE rn > (SELECT (count(*) - 1) // 50 * 50 FROM matches)"""

_RELEASE = ("CASE WHEN build_version LIKE '%10000%' THEN '10000' WHEN build_version LIKE '%10001%' THEN '10001' "
            "WHEN build_version LIKE '%10002%' THEN '10002' WHEN build_version LIKE '%10003%' THEN '10003' "
            "WHEN build_version LIKE '%10004%' THEN '10004' ELSE 'Other' END")


def _cross_facet(facet: str, expr: str, source: str, conditions: dict[str, str]) -> str:
    keep = " AND ".join(c for d, c in conditions.items() if d != facet) or "true"
    return (f"SELECT '{facet}' AS facet, CAST({expr} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n "
            f"FROM {source} WHERE {keep} AND {expr} IS NOT NULL GROUP BY 2")


_ACTIVE = {"automation_lob": "automation_lob IN ('Checkout', 'Payments')",
           "app_platform": "app_platform = 'SHOPPER ANDROID'"}
_TEST_FACETS = [("release", _RELEASE)] + [(c, c) for c in (
    "build_version", "automation_lob", "app_platform", "os_version", "project_name", "project_category_name",
    "test_case", "l1_category")]

CROSS_FILTERED_FACETS_SQL = f"""{_W},
counts AS (
  {' UNION ALL '.join(_cross_facet(f, e, 'test_w', _ACTIVE) for f, e in _TEST_FACETS)}
  UNION ALL {_cross_facet('scenarioname', 'scenarioname', 'scen_w', _ACTIVE)}
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY facet ORDER BY n DESC, value DESC) AS pos FROM counts)
SELECT facet, value, n FROM ranked WHERE facet <> 'build_version' OR pos <= 30"""

_GLOBAL = ("build_version", "automation_lob", "app_platform", "result", "bug_type", "method_type", "project_name",
           "project_category_name")

GLOBAL_FACETS_SQL = f"""{STORED_FACTS_CTES},
counts AS (
  {' UNION ALL '.join(
      f"SELECT '{c}' AS facet, {c} AS value, CAST(count(*) AS BIGINT) AS n FROM scenario_fact "
      f"WHERE {c} IS NOT NULL{' AND bug_type <> ' + chr(39) + 'NA' + chr(39) if c == 'bug_type' else ''} GROUP BY 2"
      for c in _GLOBAL)}
  UNION ALL SELECT 'l1_category', l1_category, CAST(count(*) AS BIGINT) FROM test_fact
    WHERE l1_category IS NOT NULL GROUP BY 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY facet ORDER BY n DESC, value DESC) AS pos FROM counts)
SELECT facet, value, n FROM ranked WHERE facet <> 'build_version' OR pos <= 30"""

TOP_BUILDS_SQL = f"""{STORED_FACTS_CTES},
counts AS (SELECT build_version, CAST(count(*) AS BIGINT) AS n FROM scenario_fact
           WHERE build_version IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY n DESC, build_version DESC) AS pos FROM counts)
SELECT CAST(pos AS INTEGER) AS pos, build_version, n FROM ranked WHERE pos <= 30"""

SCENARIO_NAMES_SQL = f"""{_W}
SELECT DISTINCT scenarioname FROM scen_w
WHERE automation_lob = 'Checkout' AND scenarioname IS NOT NULL AND scenarioname <> ''"""

TEST_NAMES_SQL = f"""{_W}
SELECT DISTINCT test_case FROM test_w
WHERE automation_lob = 'Checkout' AND test_case IS NOT NULL AND test_case <> ''"""

DIMENSION_DOMAINS_SQL = f"""{STORED_FACTS_CTES},
vals AS (
  SELECT DISTINCT 'automation_lob' AS dimension, automation_lob AS value FROM test_fact WHERE automation_lob IS NOT NULL
  UNION ALL SELECT DISTINCT 'app_platform', app_platform FROM test_fact WHERE app_platform IS NOT NULL
  UNION ALL SELECT DISTINCT 'bug_type', bug_type FROM test_fact WHERE bug_type IS NOT NULL
)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS sort_order
FROM vals"""

DATE_EXTENT_SQL = f"{STORED_FACTS_CTES}\nSELECT min(exe_date) AS first_date, max(exe_date) AS last_date FROM test_fact"

RUNS_BY_RELEASE_BUCKET_SQL = f"""{_W}
SELECT {_RELEASE} AS release, CAST(sum(no_of_runs) AS BIGINT) AS runs,
  CAST(sum(no_of_passed_runs) AS BIGINT) AS passed_runs, {_rate('sum(no_of_passed_runs)', 'sum(no_of_runs)')} AS pass_rate,
  CAST(count(DISTINCT build_version) AS BIGINT) AS builds
FROM test_w GROUP BY 1"""

DAILY_PASS_RATE_SQL = f"""{_W}
SELECT exe_date, automation_lob, CAST(sum(no_of_runs) AS BIGINT) AS runs,
  CAST(sum(no_of_passed_runs) AS BIGINT) AS passed_runs,
  {_rate('sum(no_of_passed_runs)', 'sum(no_of_runs)')} AS pass_rate
FROM test_w WHERE automation_lob IS NOT NULL GROUP BY 1, 2"""

FAILURE_MIX_BY_LOB_SQL = f"""{_W},
pairs AS (
  SELECT automation_lob, l1_category, CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum(no_of_runs) AS BIGINT) AS runs
  FROM test_w WHERE automation_lob IS NOT NULL AND l1_category IS NOT NULL GROUP BY 1, 2
),
lob AS (SELECT automation_lob, CAST(sum(no_of_runs) AS BIGINT) AS lob_runs FROM test_w
        WHERE automation_lob IS NOT NULL GROUP BY 1)
SELECT p.automation_lob, p.l1_category, p.fact_rows, p.runs, {_rate('p.runs', 'l.lob_runs')} AS share
FROM pairs p JOIN lob l ON p.automation_lob = l.automation_lob"""

LATEST_DAY_RESULTS_SQL = f"""WITH {TEST_FACT_CTES}
SELECT app_platform, automation_lob, max(exe_date) AS latest_date, CAST(sum(no_of_runs) AS BIGINT) AS runs,
  CAST(sum(no_of_passed_runs) AS BIGINT) AS passed_runs,
  {_rate('sum(no_of_passed_runs)', 'sum(no_of_runs)')} AS pass_rate,
  CAST(count(DISTINCT CASE WHEN no_of_runs > no_of_passed_runs THEN test_case END) AS BIGINT) AS failing_tests
FROM fact WHERE rnk = 1 GROUP BY 1, 2"""

TICKET_IMPACT_SQL = f"""{STORED_FACTS_CTES},
rows_ AS (SELECT * FROM test_fact WHERE issue_key IS NOT NULL),
modes AS (
  SELECT issue_key, bug_type,
    row_number() OVER (PARTITION BY issue_key ORDER BY count(*) DESC, bug_type ASC) AS pos
  FROM rows_ GROUP BY issue_key, bug_type
)
SELECT r.issue_key, CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum(no_of_runs) AS BIGINT) AS runs,
  CAST(sum(no_of_runs - no_of_passed_runs) AS BIGINT) AS failed_runs,
  CAST(count(DISTINCT test_case) AS BIGINT) AS tests, CAST(count(DISTINCT app_platform) AS BIGINT) AS app_platforms,
  min(exe_date) AS first_date, max(exe_date) AS last_date, any_value(m.bug_type) AS bug_type
FROM rows_ r JOIN modes m ON m.issue_key = r.issue_key AND m.pos = 1
GROUP BY r.issue_key"""

OPEN_TICKET_SLA_SQL = f"""{STORED_FACTS_CTES},
rows_ AS (SELECT *, {_SLA} AS sla FROM test_fact
          WHERE issue_key IS NOT NULL AND (status IS NULL OR status <> 'Closed')),
per AS (SELECT issue_key, min(bug_creation_date) AS created, CAST(min(sla) AS INTEGER) AS sla_days,
               CAST(sum(no_of_runs) AS BIGINT) AS runs FROM rows_ GROUP BY issue_key)
SELECT issue_key, (epoch_us({_AS_OF}) - epoch_us(created)) // 86400000000 AS age, sla_days,
  CASE WHEN (epoch_us({_AS_OF}) - epoch_us(created)) // 86400000000 > sla_days THEN 'Y' ELSE 'N' END AS oosla, runs
FROM per"""

ISSUE_KEY_HISTORY_SQL = f"""
WITH fk AS (
  SELECT DISTINCT issue_id, {_trim('old_value')} AS k FROM issue_changelog
  WHERE field_name = 'Key' AND {_trim('old_value')} <> ''
)
SELECT i.issue_id, {_trim('i.issue_key')} AS current_key,
  coalesce((SELECT list_sort(list(k)) FROM fk WHERE fk.issue_id = i.issue_id), []) AS former_keys,
  CAST((SELECT count(*) FROM fk WHERE fk.issue_id = i.issue_id AND EXISTS (
      SELECT 1 FROM issues o WHERE {_trim('o.issue_key')} = fk.k AND o.issue_id <> i.issue_id)) AS INTEGER)
    AS shared_keys
FROM issues i"""

CATALOG_CONFLICTS_SQL = f"""
WITH mapped AS (
  SELECT {_trim('automation_name')} AS method, scenario_name AS scenario, lob FROM method_catalog
  UNION ALL
  SELECT {_trim('c.automation_name')}, c.scenarioname, f.automation_lob
  FROM case_catalog c LEFT JOIN feature_catalog f ON c.scenarioname = f.feature
)
SELECT method, CAST(count(DISTINCT scenario) AS BIGINT) AS scenarios, CAST(count(DISTINCT lob) AS BIGINT) AS lobs
FROM mapped GROUP BY method HAVING count(DISTINCT scenario) > 1 OR count(DISTINCT lob) > 1"""

ISSUE_QUALITY_AUDIT_SQL = """
SELECT issue_id, issue_key, 'resolved_before_created' AS check_name FROM issues WHERE resolution_date < created
UNION ALL SELECT issue_id, issue_key, 'closed_without_resolution' FROM issues
  WHERE status = 'Closed' AND resolution_date IS NULL
UNION ALL SELECT issue_id, issue_key, 'open_with_resolution' FROM issues
  WHERE status IS NOT NULL AND status NOT IN ('Closed', 'closed', 'Resolved', 'Won''t Fix')
    AND resolution_date IS NOT NULL
UNION ALL SELECT issue_id, issue_key, 'unknown_project' FROM issues i
  WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = i.project_id)
UNION ALL SELECT issue_id, issue_key, 'bad_priority' FROM issues
  WHERE priority IS NULL OR priority NOT IN ('P0', 'P1', 'P2', 'P3', 'P4')
UNION ALL SELECT issue_id, issue_key, 'no_labels' FROM issues WHERE labels IS NULL OR len(labels) = 0"""

_RUN_COLS = ("run_id, execution_id, created_at, ingest_date, build_version, test_method, test_bundle_name, "
             "platform, app_name, os_version, framework_type, pipeline, state, result, failure_category_l1, "
             "failure_category_l1_triaged, failure_category_l2, ticket_id, is_final_retry_group")

DUPLICATE_RUN_AUDIT_SQL = f"""
WITH v AS (SELECT {_RUN_COLS}, count(*) AS c FROM test_runs GROUP BY {_RUN_COLS})
SELECT run_id, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
  min(ingest_date) AS first_ingest, max(ingest_date) AS last_ingest,
  count(DISTINCT failure_category_l1_triaged) + max(CASE WHEN failure_category_l1_triaged IS NULL THEN 1 ELSE 0 END)
    >= 2 AS retriaged
FROM v GROUP BY run_id HAVING sum(c) >= 2"""

UNCATALOGED_METHODS_SQL = f"""WITH {ELIGIBLE_RUNS_CTE}
SELECT test_method, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
  CAST(count(DISTINCT CASE WHEN result = 'FAILED' THEN run_id END) AS BIGINT) AS failed_runs,
  max(exe_date) AS last_date
FROM eligible e
WHERE test_method IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM method_catalog m WHERE {_trim('m.automation_name')} = {_trim('e.test_method')})
  AND NOT EXISTS (SELECT 1 FROM case_catalog c WHERE {_trim('c.automation_name')} = {_trim('e.test_method')})
GROUP BY test_method"""

UNKNOWN_TICKET_RUNS_SQL = f"""WITH {ELIGIBLE_RUNS_CTE}
SELECT ticket_id, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
  CAST(count(DISTINCT CASE WHEN result = 'FAILED' THEN run_id END) AS BIGINT) AS failed_runs,
  min(exe_date) AS first_date, max(exe_date) AS last_date
FROM eligible e
WHERE ticket_id IS NOT NULL AND {_trim('ticket_id')} <> ''
  AND NOT EXISTS (SELECT 1 FROM issue_changelog c WHERE c.field_name = 'Key'
                  AND {_trim('c.old_value')} = upper({_trim('e.ticket_id')}))
  AND NOT EXISTS (SELECT 1 FROM issues i WHERE {_trim('i.issue_key')} = upper({_trim('e.ticket_id')}))
GROUP BY ticket_id"""

LATE_ARRIVALS_SQL = f"""WITH {ELIGIBLE_RUNS_CTE},
lagged AS (
  SELECT DISTINCT run_id, CAST(date_diff('day', exe_date, CAST(try_strptime(ingest_date, '%Y-%m-%d') AS DATE))
    AS INTEGER) AS lag_days
  FROM eligible
  WHERE regexp_full_match(ingest_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(ingest_date, '%Y-%m-%d') IS NOT NULL
)
SELECT lag_days, CAST(count(*) AS BIGINT) AS runs, lag_days > 4 AS beyond_lookback FROM lagged GROUP BY lag_days"""

FAILURE_STREAKS_SQL = f"""WITH {ELIGIBLE_RUNS_CTE},
days AS (
  SELECT test_method, app_platform, exe_date FROM eligible WHERE test_method IS NOT NULL
  GROUP BY test_method, app_platform, exe_date
  HAVING max(CASE WHEN result = 'FAILED' THEN 1 ELSE 0 END) = 1
     AND max(CASE WHEN result = 'PASSED' THEN 1 ELSE 0 END) = 0
),
islands AS (
  SELECT *, exe_date - CAST(row_number() OVER (PARTITION BY test_method, app_platform ORDER BY exe_date) AS INTEGER)
    AS island FROM days
),
streaks AS (
  SELECT test_method, app_platform, island, CAST(count(*) AS INTEGER) AS len, max(exe_date) AS end_date
  FROM islands GROUP BY test_method, app_platform, island
)
SELECT test_method, app_platform, max(len) AS longest_streak, arg_max(len, end_date) AS last_streak,
  max(end_date) AS last_fail_date
FROM streaks GROUP BY test_method, app_platform"""

FLAKY_TESTS_SQL = f"""WITH {ELIGIBLE_RUNS_CTE},
g AS (
  SELECT test_method, build_version, app_platform, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
    CAST(count(DISTINCT CASE WHEN result = 'PASSED' THEN run_id END) AS BIGINT) AS passed_runs,
    CAST(count(DISTINCT CASE WHEN result = 'FAILED' THEN run_id END) AS BIGINT) AS failed_runs
  FROM eligible GROUP BY test_method, build_version, app_platform
)
SELECT *, {_rate('failed_runs', 'runs')} AS fail_share FROM g WHERE passed_runs > 0 AND failed_runs > 0"""

_RUN_TOTALS = ("runs, passed_runs, pass_rate, fail, fail_rate, dl_failures, dl_failures_p, infra_runs_new, "
               "infra_runs_new_p")
_FAILURE_COUNTS = ("only_infra, only_infra_p, no_of_masked_infra_runs, no_of_masked_infra_runs_p, product_bugs, "
                   "pb_perc, ppb_failures, ppb_p, pc_failure, pc_failure_p, u1, u1_p, unclassified_failure, "
                   "unclassified_failure_p")
_SUBTYPES = ("t_script_failure, t_script_failure_p, frame_failures, frame_failures_p, one_time, one_time_p, "
             "intermittent, intermittent_p, always, always_p, flow_change, flow_change_p, identifier, "
             "identifier_p, others, others_p")

KPI_RUN_TOTALS_SQL = f"SELECT {_RUN_TOTALS} FROM ({KPI_SUMMARY_SQL})"
KPI_FAILURE_COUNTS_SQL = f"SELECT {_FAILURE_COUNTS} FROM ({KPI_SUMMARY_SQL})"
KPI_SUBTYPE_COUNTS_SQL = f"SELECT {_SUBTYPES} FROM ({KPI_SUMMARY_SQL})"
KPI_COVERAGE_SQL = f"SELECT total_features, test_methods, tests, occurrence FROM ({KPI_SUMMARY_SQL})"

_BUILD_OUTCOMES = """
per_run AS (
  SELECT test_method, app_platform, build_version, run_id,
    max(CASE WHEN result = 'PASSED' THEN 1 ELSE 0 END) AS p, max(CASE WHEN result = 'FAILED' THEN 1 ELSE 0 END) AS f,
    min(exe_date) AS first_run_date
  FROM eligible WHERE test_method IS NOT NULL AND build_version IS NOT NULL
  GROUP BY test_method, app_platform, build_version, run_id
),
builds AS (
  SELECT test_method, app_platform, build_version, min(first_run_date) AS first_date,
    CAST(count(*) AS BIGINT) AS runs, CAST(sum(p) AS BIGINT) AS passed_runs, CAST(sum(f) AS BIGINT) AS failed_runs
  FROM per_run GROUP BY test_method, app_platform, build_version
)"""

REGRESSION_ONSET_SQL = f"""WITH {ELIGIBLE_RUNS_CTE},
{_BUILD_OUTCOMES},
ordered AS (
  SELECT *,
    CASE WHEN failed_runs > 0 AND passed_runs = 0 THEN 'fail'
         WHEN passed_runs > 0 AND failed_runs = 0 THEN 'pass' ELSE 'mixed' END AS status
  FROM builds
),
lagged AS (
  SELECT *,
    lag(status) OVER w AS prev_status, lag(build_version) OVER w AS previous_build,
    lag(first_date) OVER w AS previous_first_date
  FROM ordered
  WINDOW w AS (PARTITION BY test_method, app_platform ORDER BY first_date, build_version)
)
SELECT test_method, app_platform, build_version, first_date, failed_runs, previous_build, previous_first_date
FROM lagged WHERE status = 'fail' AND prev_status = 'pass'"""

PLATFORM_PARITY_SQL = f"""WITH {ELIGIBLE_RUNS_CTE},
{_BUILD_OUTCOMES}
SELECT test_method, build_version,
  list_sort(list(app_platform) FILTER (WHERE passed_runs > 0 AND failed_runs = 0)) AS passing_platforms,
  list_sort(list(app_platform) FILTER (WHERE failed_runs > 0 AND passed_runs = 0)) AS failing_platforms,
  CAST(sum(runs) AS BIGINT) AS runs
FROM builds WHERE app_platform IS NOT NULL
GROUP BY test_method, build_version
HAVING count(*) FILTER (WHERE passed_runs > 0 AND failed_runs = 0) > 0
   AND count(*) FILTER (WHERE failed_runs > 0 AND passed_runs = 0) > 0"""

VALIDATED_TEST_RUNS_SQL = f"""
SELECT {_RUN_COLS} FROM test_runs
WHERE run_id IS NOT NULL AND execution_id IS NOT NULL AND created_at IS NOT NULL AND ingest_date IS NOT NULL
  AND regexp_full_match(ingest_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(ingest_date, '%Y-%m-%d') IS NOT NULL"""

# Final state of the streaming queries after the whole run table has been read.
STREAMING_RUN_ROLLUP_SQL = f"""WITH {TEST_ROLLUP_CTES}
SELECT exe_date, build_version, test_case, automation_lob, platform, framework_type, pipeline, app_name, app_platform,
  os_version, result, state, failure_category_l1, failure_category_l1_triaged, failure_category_l2, bug_id,
  method_type, no_of_runs, no_of_passed_runs, dl_failures, no_of_infra_runs, no_of_masked_infra_runs
FROM rollup WHERE method_type = 'primary'"""

STREAMING_DAILY_PASS_RATE_SQL = f"""WITH {ELIGIBLE_RUNS_CTE},
daily AS (
  SELECT exe_date, app_platform, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
    CAST(count(DISTINCT CASE WHEN result = 'PASSED' THEN run_id END) AS BIGINT) AS passed_runs
  FROM eligible GROUP BY exe_date, app_platform
)
SELECT exe_date, app_platform, runs, passed_runs, {_rate('passed_runs', 'runs')} AS pass_rate FROM daily"""

STREAMING_RUN_DEDUP_SQL = """
SELECT run_id, min(ingest_date) AS first_ingest, max(ingest_date) AS last_ingest, CAST(count(*) AS BIGINT) AS copies
FROM test_runs GROUP BY run_id"""

STREAMING_TICKET_FIRST_SEEN_SQL = f"""
WITH t AS (
  SELECT upper({_trim('ticket_id')}) AS ticket, run_id, created_at FROM test_runs
  WHERE ticket_id IS NOT NULL AND {_trim('ticket_id')} <> ''
),
firsts AS (SELECT ticket, min(created_at) AS c FROM t GROUP BY ticket)
SELECT t.ticket, epoch_ms(any_value(f.c)) AS first_seen,
  min(CASE WHEN t.created_at = f.c THEN t.run_id END) AS first_run_id,
  CAST(count(DISTINCT t.run_id) AS BIGINT) AS runs
FROM t JOIN firsts f ON t.ticket = f.ticket
GROUP BY t.ticket"""

TICKET_CLUSTERS_SQL = STORED_FACTS_CTES.replace("WITH test_fact AS", "WITH RECURSIVE test_fact AS", 1) + """,
edges AS (SELECT DISTINCT test_case AS t, issue_key AS i FROM test_fact
          WHERE test_case IS NOT NULL AND issue_key IS NOT NULL),
linked AS (SELECT DISTINCT a.t AS src, b.t AS dst FROM edges a JOIN edges b ON a.i = b.i),
reach(src, dst) AS (
  SELECT src, dst FROM linked
  UNION
  SELECT r.src, l.dst FROM reach r JOIN linked l ON r.dst = l.src
)
SELECT r.src AS test_case, min(r.dst) AS cluster_id, CAST(count(DISTINCT r.dst) AS BIGINT) AS cluster_tests,
  CAST(count(DISTINCT e.i) AS BIGINT) AS cluster_issues
FROM reach r JOIN edges e ON e.t = r.dst
GROUP BY r.src"""
