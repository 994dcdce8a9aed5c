-- Missing and unparseable raw timestamps per column.
WITH
cur_report AS (
  SELECT * FROM project_report QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_key)
),
cur_tasks AS (
  SELECT * FROM project_tasks QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
cur_status AS (
  SELECT * FROM task_status QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
)
SELECT 'project_report' AS table_name, 'first_task_start_date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE first_task_start_date IS NULL) AS n_null, count(*) FILTER (WHERE first_task_start_date IS NOT NULL AND (CASE WHEN regexp_full_match(first_task_start_date, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(first_task_start_date, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(first_task_start_date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END) IS NULL) AS n_unparsed FROM cur_report
UNION ALL
SELECT 'project_tasks' AS table_name, 'plan_start' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE plan_start IS NULL) AS n_null, count(*) FILTER (WHERE plan_start IS NOT NULL AND (CASE WHEN regexp_full_match(plan_start, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(plan_start, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(plan_start, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END) IS NULL) AS n_unparsed FROM cur_tasks
UNION ALL
SELECT 'project_tasks' AS table_name, 'plan_complete' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE plan_complete IS NULL) AS n_null, count(*) FILTER (WHERE plan_complete IS NOT NULL AND (CASE WHEN regexp_full_match(plan_complete, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(plan_complete, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(plan_complete, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END) IS NULL) AS n_unparsed FROM cur_tasks
UNION ALL
SELECT 'project_tasks' AS table_name, 'act_start' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE act_start IS NULL) AS n_null, count(*) FILTER (WHERE act_start IS NOT NULL AND (CASE WHEN regexp_full_match(act_start, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(act_start, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(act_start, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END) IS NULL) AS n_unparsed FROM cur_tasks
UNION ALL
SELECT 'task_status' AS table_name, 'act_complete' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE act_complete IS NULL) AS n_null, count(*) FILTER (WHERE act_complete IS NOT NULL AND (CASE WHEN regexp_full_match(act_complete, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(act_complete, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(act_complete, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END) IS NULL) AS n_unparsed FROM cur_status
