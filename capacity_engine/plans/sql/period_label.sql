-- Label of each planned-start day.
WITH
cur_tasks AS (
  SELECT * FROM project_tasks QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
tasks_scan AS (
  SELECT regexp_replace(request_key, '\.0+$', '') AS project_number, request_key, task_key, task_name,
    CASE WHEN regexp_full_match(plan_start, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(plan_start, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(plan_start, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS plan_start, CASE WHEN regexp_full_match(plan_complete, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(plan_complete, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(plan_complete, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS plan_complete, CASE WHEN regexp_full_match(act_start, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(act_start, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(act_start, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS act_start,
    regexp_replace(project_number, '\.0+$', '') AS payload_project_number, CAST(coalesce(len(task_users), 0) AS INTEGER) AS n_users
  FROM cur_tasks
)
SELECT day,
  CASE WHEN day(day) = 1 THEN 'Early ' || strftime(day, '%B %Y')
       WHEN day(day) = 15 THEN 'Late ' || strftime(day, '%B %Y')
       ELSE 'On ' || strftime(day, '%d%B%Y') END AS label
FROM (SELECT DISTINCT CAST(plan_start AS DATE) AS day FROM tasks_scan WHERE plan_start IS NOT NULL)
