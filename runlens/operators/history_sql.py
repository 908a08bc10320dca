"""Reference SQL for triage latency, reopened bugs, retries, missing runs, restated days, broken tests and release readiness.

DuckDB statements over the source tables, used by the tests as an independent
check.  ``run_retries`` is a view like the other tables.
"""

from __future__ import annotations

from runlens.operators.fact_sql import (
    _BUNDLES, ELIGIBLE_RUNS_CTE, STORED_FACTS_CTES, STORED_TEST_FACT_SQL, TICKET_RESOLUTION_SQL, _trim,
)
from runlens.operators.report_sql import _WINDOW, _rate

_FAILED_CTES = f"""WITH {ELIGIBLE_RUNS_CTE},
failed AS (SELECT *, make_timestamptz(created_at * 1000) AS at_time FROM eligible WHERE result = 'FAILED'),
resolution AS ({TICKET_RESOLUTION_SQL})"""
_DAY = 86_400_000_000

TIME_TO_TRIAGE_SQL = f"""{_FAILED_CTES},
carried AS (
  SELECT r.issue_id, CASE WHEN r.issue_id IS NULL THEN upper({_trim('f.ticket_id')}) ELSE i.issue_key END AS ticket,
         f.test_method, f.at_time
  FROM failed f JOIN resolution r ON r.ticket_id = f.ticket_id LEFT JOIN issues i ON i.issue_id = r.issue_id
  WHERE {_trim('f.ticket_id')} <> ''
),
times AS (
  SELECT c.issue_id, c.ticket, min(least(c.at_time, f.at_time)) AS first_failed_at, min(c.at_time) AS first_ticketed_at
  FROM carried c LEFT JOIN (SELECT test_method, min(at_time) AS at_time FROM failed GROUP BY 1) f
    ON f.test_method = c.test_method
  GROUP BY ALL
)
SELECT *, (epoch_us(first_ticketed_at) - epoch_us(first_failed_at)) // {_DAY} AS days_to_triage FROM times"""

RECURRING_CLOSED_TICKETS_SQL = f"""{_FAILED_CTES}
SELECT i.issue_id, i.issue_key, i.resolution_date, count(DISTINCT f.run_id) AS failed_runs,
       count(DISTINCT f.test_method) AS tests, min(f.at_time) AS first_failure, max(f.at_time) AS last_failure,
       (epoch_us(min(f.at_time)) - epoch_us(i.resolution_date)) // {_DAY} AS days_to_recur
FROM failed f JOIN resolution r ON r.ticket_id = f.ticket_id JOIN issues i ON i.issue_id = r.issue_id
WHERE i.status = 'Closed' AND f.at_time > i.resolution_date
GROUP BY i.issue_id, i.issue_key, i.resolution_date"""

RETRY_RECOVERY_SQL = f"""
WITH RECURSIVE copies AS (
  SELECT * FROM test_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ingest_date DESC NULLS LAST,
    created_at DESC NULLS LAST, result DESC NULLS LAST, test_method DESC NULLS LAST) = 1
),
links AS (
  SELECT run_id AS a, retried_run_id AS b FROM run_retries
  WHERE run_id <> retried_run_id AND run_id IN (SELECT run_id FROM copies) AND retried_run_id IN (SELECT run_id FROM copies)
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (SELECT a AS node, a AS other FROM both_ways UNION SELECT r.node, w.b FROM reached r JOIN both_ways w ON w.a = r.other),
chained AS (SELECT node AS run_id, min(other) AS chain FROM reached GROUP BY node),
placed AS (
  SELECT c.*, chain, row_number() OVER (PARTITION BY chain ORDER BY created_at NULLS FIRST, run_id) AS at_place,
         count(*) OVER (PARTITION BY chain) AS n
  FROM copies c JOIN chained USING (run_id)
),
chains AS (
  SELECT f.test_method, f.n, f.result IS DISTINCT FROM 'PASSED' AS failed, l.result IS NOT DISTINCT FROM 'PASSED' AS rescued
  FROM placed f JOIN placed l ON l.chain = f.chain AND f.at_place = 1 AND l.at_place = l.n
),
tests AS (
  SELECT test_method, count(*) AS chains, CAST(sum(n) AS BIGINT) AS attempts, max(n) AS longest_chain,
         count(*) FILTER (WHERE failed) AS failed_first, count(*) FILTER (WHERE failed AND rescued) AS recovered
  FROM chains GROUP BY test_method
)
SELECT *, {_rate('recovered', 'failed_first')} AS recovery_rate FROM tests"""

_DATE = "DATE '1970-01-01' + CAST(floor(r.created_at / 86400000) AS INTEGER)"

UNREPORTED_RUNS_SQL = f"""
WITH reasons AS (
  SELECT r.run_id, {_DATE} AS run_date,
    CASE WHEN e.execution_id IS NULL THEN 'no_execution'
         WHEN r.is_final_retry_group IS NOT TRUE THEN 'not_final_retry'
         WHEN e.state IS NULL OR e.state = 'aborted' THEN 'aborted'
         WHEN r.framework_type IS DISTINCT FROM 'appium' THEN 'framework'
         WHEN e.trigger_by IS DISTINCT FROM 'auto-trigger' THEN 'trigger'
         WHEN r.test_bundle_name IS NULL OR r.test_bundle_name NOT IN ({_BUNDLES}) THEN 'bundle'
         WHEN r.failure_category_l2 IS NULL OR lower(r.failure_category_l2) = 'evicted' THEN 'evicted'
         WHEN r.created_at IS NULL OR {_DATE} < DATE '2025-01-01' THEN 'too_old'
         WHEN r.build_version IS NULL OR NOT regexp_matches(r.build_version, '1000[0-4]') THEN 'not_release'
         WHEN EXISTS (SELECT 1 FROM holidays h WHERE TRY_CAST(h.holiday_date AS DATE) = {_DATE}) THEN 'holiday'
         WHEN (r.test_method NOT IN (SELECT test_method FROM excluded_methods)) IS NOT TRUE THEN 'excluded_method'
         WHEN NOT EXISTS (SELECT 1 FROM method_catalog m WHERE {_trim('m.automation_name')} = {_trim('r.test_method')}
                            AND m.lob <> 'Localization')
          AND (coalesce(TRY_CAST(r.ingest_date AS DATE) < DATE '2025-03-27', true)
               OR NOT EXISTS (SELECT 1 FROM case_catalog c JOIN feature_catalog f ON f.feature = c.scenarioname
                              WHERE {_trim('c.automation_name')} = {_trim('r.test_method')}
                                AND lower(c.platform) = lower(r.platform) AND f.automation_lob <> 'Localization'))
         THEN 'no_lob' ELSE 'reported' END AS reason
  FROM test_runs r LEFT JOIN test_executions e ON e.execution_id = r.execution_id
)
SELECT run_date, reason, count(*) AS run_rows, count(DISTINCT run_id) AS runs FROM reasons GROUP BY ALL"""

_EARLIER_FACT = STORED_TEST_FACT_SQL.replace("FROM test_runs r", "FROM (SELECT * FROM test_runs WHERE ingest_date <= '2025-03-30') r")

RESTATED_RESULTS_SQL = f"""
WITH earlier AS MATERIALIZED ({_EARLIER_FACT}),
later AS MATERIALIZED ({STORED_TEST_FACT_SQL}),
removed AS (SELECT * FROM earlier EXCEPT ALL SELECT * FROM later),
added AS (SELECT * FROM later EXCEPT ALL SELECT * FROM earlier),
counts AS (
  SELECT exe_date, automation_lob, no_of_runs AS rb, 0 AS ra, no_of_passed_runs AS pb, 0 AS pa, 0 AS gone, 0 AS fresh FROM earlier
  UNION ALL SELECT exe_date, automation_lob, 0, no_of_runs, 0, no_of_passed_runs, 0, 0 FROM later
  UNION ALL SELECT exe_date, automation_lob, 0, 0, 0, 0, 1, 0 FROM removed
  UNION ALL SELECT exe_date, automation_lob, 0, 0, 0, 0, 0, 1 FROM added
)
SELECT exe_date, automation_lob, CAST(sum(rb) AS BIGINT) AS runs_before, CAST(sum(ra) AS BIGINT) AS runs_after,
       CAST(sum(pb) AS BIGINT) AS passed_before, CAST(sum(pa) AS BIGINT) AS passed_after,
       CAST(sum(gone) AS BIGINT) AS rows_removed, CAST(sum(fresh) AS BIGINT) AS rows_added
FROM counts GROUP BY ALL HAVING sum(gone) + sum(fresh) > 0"""

RELEASE_READINESS_SQL = f"""{STORED_FACTS_CTES},
builds AS (
  SELECT build_version, CAST(sum(no_of_runs) AS BIGINT) AS runs, CAST(sum(no_of_passed_runs) AS BIGINT) AS passed_runs,
         CAST(coalesce(sum(no_of_runs) FILTER (WHERE bug_type = 'Not triaged'), 0) AS BIGINT) AS untriaged_runs,
         count(DISTINCT issue_key) FILTER (WHERE bug_type = 'Product Bugs' AND status IS DISTINCT FROM 'Closed') AS open_bugs,
         min(bug_creation_date) FILTER (WHERE bug_type = 'Product Bugs' AND status IS DISTINCT FROM 'Closed') AS oldest
  FROM test_fact WHERE {_WINDOW} GROUP BY build_version
)
SELECT row_number() OVER (ORDER BY passed_runs / runs, runs DESC, build_version) AS pos, build_version, runs, passed_runs,
       printf('%.2f%%', {_rate('passed_runs', 'runs')}) AS pass_rate, untriaged_runs, open_bugs,
       DATE '2025-03-31' - CAST(oldest AS DATE) AS oldest_bug_days
FROM builds"""

BROKEN_TESTS_SQL = f"""WITH {ELIGIBLE_RUNS_CTE},
results AS (
  SELECT test_method, app_platform, result, created_at, run_id FROM eligible
  WHERE test_method IS NOT NULL AND result IN ('PASSED', 'FAILED')
),
passes AS (
  SELECT test_method, app_platform, max(created_at) AS last_passed FROM results
  WHERE result = 'PASSED' GROUP BY ALL
)
SELECT r.test_method, r.app_platform, epoch_ms(any_value(p.last_passed)) AS last_passed_at,
  epoch_ms(min(r.created_at)) AS broken_since, epoch_ms(max(r.created_at)) AS last_failed_at,
  CAST(count(DISTINCT r.run_id) AS BIGINT) AS failed_runs
FROM results r LEFT JOIN passes p
  ON r.test_method = p.test_method AND r.app_platform IS NOT DISTINCT FROM p.app_platform
WHERE r.result = 'FAILED' AND (p.last_passed IS NULL OR r.created_at > p.last_passed)
GROUP BY r.test_method, r.app_platform"""

ROLLING_TEST_COVERAGE_SQL = f"""{STORED_FACTS_CTES},
ran AS (SELECT DISTINCT automation_lob, exe_date, test_case FROM test_fact WHERE no_of_runs > 0 AND test_case IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(exe_date), max(exe_date), INTERVAL 1 DAY)) AS DATE) AS day FROM ran),
spans AS (
  SELECT automation_lob, day, CAST(count(DISTINCT CASE WHEN day - exe_date < 7 THEN test_case END) AS BIGINT) AS tests_7_days,
         CAST(count(DISTINCT test_case) AS BIGINT) AS tests_28_days
  FROM ran JOIN days ON day - exe_date BETWEEN 0 AND 27
  GROUP BY automation_lob, day
)
SELECT *, tests_28_days - tests_7_days AS quiet_tests FROM spans"""
