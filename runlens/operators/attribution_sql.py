"""Reference SQL for misattributed tickets, overcounted runs, pass-rate drivers and the bug backlog.

DuckDB statements over the source tables, used by the tests as an independent check.
"""

from __future__ import annotations

from runlens.operators.fact_sql import (
    _TEST_KEYS, ELIGIBLE_RUNS_CTE, ISSUE_FLAGS_CTE, STORED_FACTS_CTES, TEST_FACT_SQL, TICKET_RESOLUTION_SQL, _trim,
)

MISATTRIBUTED_TICKETS_SQL = f"""WITH {ELIGIBLE_RUNS_CTE},
resolution AS ({TICKET_RESOLUTION_SQL}),
runs AS (SELECT DISTINCT upper({_trim('ticket_id')}) AS ticket, run_id, created_at * 1000 AS moment FROM eligible WHERE {_trim('ticket_id')} <> ''),
credited AS (SELECT DISTINCT upper({_trim('ticket_id')}) AS ticket, issue_id FROM resolution WHERE issue_id IS NOT NULL),
renamed AS (SELECT issue_id, epoch_us(changed_at) AS moment, {_trim('old_value')} AS name FROM issue_changelog
            WHERE field_name = 'Key' AND old_value IS NOT NULL AND changed_at IS NOT NULL),
named AS (
  SELECT r.ticket, r.run_id, r.moment, i.issue_id, any_value({_trim('i.issue_key')}) AS today, min({{'moment': c.moment, 'name': c.name}}) AS next
  FROM runs r JOIN issues i ON epoch_us(i.created) <= r.moment LEFT JOIN renamed c ON c.issue_id = i.issue_id AND c.moment > r.moment
  GROUP BY r.ticket, r.run_id, r.moment, i.issue_id
),
meant AS (SELECT ticket, run_id, moment, issue_id FROM named WHERE CASE WHEN next.moment IS NULL THEN today ELSE next.name END = ticket),
expected AS (SELECT DISTINCT m.ticket, m.run_id, m.moment, c.issue_id FROM meant m JOIN credited c ON c.ticket = m.ticket),
wrong AS (SELECT * FROM expected EXCEPT SELECT * FROM meant),
missed AS (SELECT * FROM meant EXCEPT SELECT * FROM expected),
found AS (SELECT *, run_id AS wrong_id, NULL AS missed_id FROM wrong UNION ALL SELECT *, NULL, run_id FROM missed)
SELECT ticket, f.issue_id, i.issue_key, count(DISTINCT wrong_id) AS wrong_runs, count(DISTINCT missed_id) AS missed_runs
FROM found f LEFT JOIN issues i ON i.issue_id = f.issue_id GROUP BY ALL"""

OVERCOUNTED_RUNS_SQL = f"""WITH rows AS ({TEST_FACT_SQL}),
published AS (SELECT exe_date, CAST(sum(no_of_runs) AS BIGINT) AS published_runs FROM rows GROUP BY exe_date),
listed AS (SELECT DISTINCT {_TEST_KEYS}, unnest(string_split(run_uuids, ', ')) AS run_id FROM rows),
levels AS (
  SELECT exe_date, count(DISTINCT run_id) AS l1, count(DISTINCT {{'r': run_id, 'm': method_type}}) AS l2,
         count(DISTINCT {{'r': run_id, 'm': method_type, 'l': automation_lob}}) AS l3, count(*) AS l4
  FROM listed GROUP BY exe_date
)
SELECT exe_date, published_runs, l1 AS distinct_runs, l2 - l1 AS both_catalogs, l3 - l2 AS several_lobs,
       l4 - l3 AS changed_copies, published_runs - l4 AS repeated_lookups
FROM published JOIN levels USING (exe_date)"""

PASS_RATE_DRIVERS_SQL = f"""{STORED_FACTS_CTES},
rows AS (
  SELECT test_case, exe_date >= DATE '2025-03-01' AS later, no_of_runs AS n, no_of_passed_runs AS p FROM test_fact
  WHERE no_of_runs > 0 AND test_case IS NOT NULL AND exe_date BETWEEN DATE '2025-01-29' AND DATE '2025-03-31'
),
tests AS (
  SELECT test_case, coalesce(sum(n) FILTER (WHERE NOT later), 0)::BIGINT AS n0, coalesce(sum(n) FILTER (WHERE later), 0)::BIGINT AS n1,
         coalesce(sum(p) FILTER (WHERE NOT later), 0)::BIGINT AS p0, coalesce(sum(p) FILTER (WHERE later), 0)::BIGINT AS p1
  FROM rows GROUP BY test_case
),
total AS (SELECT sum(n0)::DOUBLE AS t0, sum(n1)::DOUBLE AS t1, 100 * sum(p0) / sum(n0)::DOUBLE AS r0 FROM tests),
rates AS (SELECT *, CASE WHEN n0 > 0 THEN 100.0::DOUBLE * p0 / n0 ELSE r0 END AS own FROM tests, total WHERE t0 > 0 AND t1 > 0)
SELECT test_case, n0 AS runs_before, n1 AS runs_after,
       round(CASE WHEN n1 > 0 THEN n1 / t1 * (100.0::DOUBLE * p1 / n1 - own) ELSE 0 END, 6) AS rate_effect,
       round((n1 / t1 - n0 / t0) * (own - r0), 6) AS mix_effect
FROM rates"""

BUG_BACKLOG_HISTORY_SQL = f"""WITH {ISSUE_FLAGS_CTE},
days AS (SELECT CAST(unnest(range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY)) AS DATE) AS day),
bugs AS (
  SELECT day, epoch_us(day) AS start, f.* FROM days JOIN issue_flag_rows f ON epoch_us(f.created) <= epoch_us(day)
  WHERE pb_flag = 1 AND (status IS DISTINCT FROM 'Closed' OR epoch_us(resolution_date) > epoch_us(day))
),
state AS (
  SELECT b.day, b.start, b.issue_id, b.created, b.priority,
         min({{'moment': epoch_us(c.changed_at), 'missing': c.old_value IS NULL, 'value': c.old_value}}) FILTER (WHERE c.issue_id IS NOT NULL) AS next
  FROM bugs b LEFT JOIN issue_changelog c ON c.issue_id = b.issue_id AND c.field_name = 'priority' AND epoch_us(c.changed_at) > b.start
  GROUP BY ALL
),
named AS (SELECT *, CASE WHEN next IS NULL THEN priority ELSE next.value END AS p FROM state),
placed AS (
  SELECT day, CASE WHEN p IN ('P0', 'P1', 'P2', 'P3', 'P4') THEN p ELSE 'none' END AS priority,
         (start - epoch_us(created)) // 86400000000 > CASE p WHEN 'P0' THEN 1 WHEN 'P1' THEN 7 WHEN 'P2' THEN 30 WHEN 'P3' THEN 120 WHEN 'P4' THEN 365 END AS late
  FROM named
)
SELECT d.day, q.priority, count(p.day) AS open_bugs, count(*) FILTER (WHERE p.late) AS out_of_sla
FROM days d CROSS JOIN (SELECT unnest(['P0', 'P1', 'P2', 'P3', 'P4', 'none']) AS priority) q
LEFT JOIN placed p ON p.day = d.day AND p.priority = q.priority GROUP BY ALL"""
