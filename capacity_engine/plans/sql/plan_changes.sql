-- Plan rows that the latest landing of each project added or removed.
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
),
cur_status AS (
  SELECT * FROM task_status QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
status_scan AS (
  SELECT regexp_replace(request_key, '\.0+$', '') AS project_number, request_key, task_key, CASE WHEN regexp_full_match(act_complete, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(act_complete, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(act_complete, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS act_complete FROM cur_status
),
users_scan AS (
  SELECT regexp_replace(request_key, '\.0+$', '') AS project_number, task_key AS row_task_key,
    u.task_key AS task_key, u.user_name AS user_name
  FROM (SELECT request_key, task_key, unnest(task_users) AS u FROM cur_tasks WHERE task_users IS NOT NULL)
),
assign AS (
  SELECT t.project_number, t.task_key, t.task_name, t.plan_start, t.plan_complete, t.act_start,
    s.act_complete, u.user_name
  FROM tasks_scan t
  LEFT JOIN status_scan s ON s.project_number = t.project_number AND s.task_key = t.task_key
  LEFT JOIN (SELECT project_number, task_key, user_name FROM users_scan WHERE task_key IS NOT NULL) u
    ON u.project_number = t.project_number AND u.task_key = t.task_key
),
plan AS (
  SELECT r.project_number, a.task_key, a.task_name, a.plan_start, a.plan_complete, a.act_start,
    a.act_complete, a.user_name
  FROM recent r LEFT JOIN assign a ON a.project_number = r.project_number
  WHERE NOT coalesce(regexp_matches(a.task_name, '[Cc}]lient'), false)
),
cur_tasks_before AS (
  SELECT t.* FROM project_tasks t JOIN (
    SELECT request_key, list_reverse_sort(list(DISTINCT fetched_at)) AS times FROM project_tasks GROUP BY request_key
  ) l ON l.request_key = t.request_key AND t.fetched_at = coalesce(l.times[2], l.times[1])
),
tasks_scan_before AS (
  SELECT regexp_replace(request_key, '\.0+$', '') AS project_number, request_key, task_key, task_name,
    CASE WHEN regexp_full_match(plan_start, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(plan_start, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(plan_start, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS plan_start, CASE WHEN regexp_full_match(plan_complete, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(plan_complete, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(plan_complete, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS plan_complete, CASE WHEN regexp_full_match(act_start, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(act_start, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(act_start, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS act_start,
    regexp_replace(project_number, '\.0+$', '') AS payload_project_number, CAST(coalesce(len(task_users), 0) AS INTEGER) AS n_users
  FROM cur_tasks_before
),
cur_status_before AS (
  SELECT t.* FROM task_status t JOIN (
    SELECT request_key, list_reverse_sort(list(DISTINCT fetched_at)) AS times FROM task_status GROUP BY request_key
  ) l ON l.request_key = t.request_key AND t.fetched_at = coalesce(l.times[2], l.times[1])
),
status_scan_before AS (
  SELECT regexp_replace(request_key, '\.0+$', '') AS project_number, request_key, task_key, CASE WHEN regexp_full_match(act_complete, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(act_complete, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(act_complete, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS act_complete FROM cur_status_before
),
users_scan_before AS (
  SELECT regexp_replace(request_key, '\.0+$', '') AS project_number, task_key AS row_task_key,
    u.task_key AS task_key, u.user_name AS user_name
  FROM (SELECT request_key, task_key, unnest(task_users) AS u FROM cur_tasks_before WHERE task_users IS NOT NULL)
),
assign_before AS (
  SELECT t.project_number, t.task_key, t.task_name, t.plan_start, t.plan_complete, t.act_start,
    s.act_complete, u.user_name
  FROM tasks_scan_before t
  LEFT JOIN status_scan_before s ON s.project_number = t.project_number AND s.task_key = t.task_key
  LEFT JOIN (SELECT project_number, task_key, user_name FROM users_scan_before WHERE task_key IS NOT NULL) u
    ON u.project_number = t.project_number AND u.task_key = t.task_key
),
plan_before AS (
  SELECT r.project_number, a.task_key, a.task_name, a.plan_start, a.plan_complete, a.act_start,
    a.act_complete, a.user_name
  FROM recent r LEFT JOIN assign_before a ON a.project_number = r.project_number
  WHERE NOT coalesce(regexp_matches(a.task_name, '[Cc}]lient'), false)
)
SELECT 'added' AS change, * FROM (SELECT project_number, task_key, task_name, plan_start, plan_complete, act_start, act_complete, user_name FROM plan EXCEPT ALL SELECT project_number, task_key, task_name, plan_start, plan_complete, act_start, act_complete, user_name FROM plan_before)
UNION ALL
SELECT 'removed' AS change, * FROM (SELECT project_number, task_key, task_name, plan_start, plan_complete, act_start, act_complete, user_name FROM plan_before EXCEPT ALL SELECT project_number, task_key, task_name, plan_start, plan_complete, act_start, act_complete, user_name FROM plan)
