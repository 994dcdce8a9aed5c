-- Tasks with one row per assignee.
WITH
cur_tasks AS (
  SELECT * FROM project_tasks QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
tasks_scan AS (
  SELECT regexp_replace(request_key, '\.0+$', '') AS project_number, request_key, task_key, task_name,
    CASE WHEN regexp_full_match(plan_start, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(plan_start, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(plan_start, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS plan_start, CASE WHEN regexp_full_match(plan_complete, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(plan_complete, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(plan_complete, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS plan_complete, CASE WHEN regexp_full_match(act_start, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(act_start, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(act_start, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS act_start,
    regexp_replace(project_number, '\.0+$', '') AS payload_project_number, CAST(coalesce(len(task_users), 0) AS INTEGER) AS n_users
  FROM cur_tasks
),
users_scan AS (
  SELECT regexp_replace(request_key, '\.0+$', '') AS project_number, task_key AS row_task_key,
    u.task_key AS task_key, u.user_name AS user_name
  FROM (SELECT request_key, task_key, unnest(task_users) AS u FROM cur_tasks WHERE task_users IS NOT NULL)
)
SELECT t.project_number, t.task_key, t.task_name, u.user_name
FROM tasks_scan t LEFT JOIN (SELECT * FROM users_scan WHERE task_key IS NOT NULL) u
  ON u.project_number = t.project_number AND u.task_key = t.task_key
