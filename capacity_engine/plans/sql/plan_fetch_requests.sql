-- Keyed requests of a landing run.
WITH
cur_employees AS (
  SELECT * FROM employees QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_key)
),
cur_report AS (
  SELECT * FROM project_report QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_key)
)
SELECT DISTINCT 'time' AS endpoint, employee_key AS request_key FROM cur_employees
UNION SELECT e.endpoint, project_number FROM cur_report, (VALUES ('project'), ('tasks')) e(endpoint)
WHERE project_number IS NOT NULL AND CASE WHEN regexp_full_match(first_task_start_date, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(first_task_start_date, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(first_task_start_date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END > (TIMESTAMP '2026-11-09 00:00:00' - INTERVAL 365 DAY)
