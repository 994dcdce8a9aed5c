-- Recent report rows with their tasks.
WITH
cur_report AS (
  SELECT * FROM project_report QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_key)
),
report_scan AS (
  SELECT report_pos, regexp_replace(project_number, '\.0+$', '') AS project_number, project_number AS raw_project_number,
    CASE WHEN regexp_full_match(first_task_start_date, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(first_task_start_date, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(first_task_start_date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS first_task_start_date, project_name, client_name FROM cur_report
),
recent AS (
  SELECT report_pos, project_number FROM report_scan WHERE first_task_start_date > (TIMESTAMP '2026-11-09 00:00:00' - INTERVAL 365 DAY) AND project_number IS NOT NULL
),
cur_tasks AS (
  SELECT * FROM project_tasks QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
tasks_scan AS (
  SELECT regexp_replace(request_key, '\.0+$', '') AS project_number, request_key, task_key, task_name,
    CASE WHEN regexp_full_match(plan_start, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(plan_start, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(plan_start, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS plan_start, CASE WHEN regexp_full_match(plan_complete, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(plan_complete, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(plan_complete, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS plan_complete, CASE WHEN regexp_full_match(act_start, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(act_start, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(act_start, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS act_start,
    regexp_replace(project_number, '\.0+$', '') AS payload_project_number, CAST(coalesce(len(task_users), 0) AS INTEGER) AS n_users
  FROM cur_tasks
)
SELECT r.report_pos, r.project_number, t.task_key, t.task_name, t.plan_start
FROM recent r LEFT JOIN tasks_scan t ON t.project_number = r.project_number
