-- Planned requests still pending since the run start.
WITH
cur_employees AS (
  SELECT * FROM employees QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_key)
),
cur_report AS (
  SELECT * FROM project_report QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_key)
)
, planned AS (SELECT DISTINCT 'time' AS endpoint, employee_key AS request_key FROM cur_employees
  UNION SELECT e.endpoint, project_number FROM cur_report, (VALUES ('project'), ('tasks')) e(endpoint)
  WHERE project_number IS NOT NULL AND CASE WHEN regexp_full_match(first_task_start_date, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(first_task_start_date, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(first_task_start_date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END > (TIMESTAMP '2026-11-09 00:00:00' - INTERVAL 365 DAY)),
since AS (SELECT * FROM fetch_log WHERE fetched_at >= TIMESTAMP '2026-11-08 00:00:00')
SELECT p.endpoint, p.request_key, count(s.request_id) AS attempts,
  arg_max(s.status_code, s.fetched_at) AS last_status, arg_max(s.reason, s.fetched_at) AS last_reason
FROM planned p LEFT JOIN since s ON s.endpoint = p.endpoint AND s.request_key = p.request_key
WHERE NOT EXISTS (SELECT 1 FROM since d WHERE d.endpoint = p.endpoint AND d.request_key = p.request_key AND d.status_code = 200)
GROUP BY p.endpoint, p.request_key
