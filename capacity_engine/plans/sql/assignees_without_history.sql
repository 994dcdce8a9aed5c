-- Assignee names matching no timesheet owner.
WITH
cur_tasks AS (
  SELECT * FROM project_tasks QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
users_scan AS (
  SELECT regexp_replace(request_key, '\.0+$', '') AS project_number, task_key AS row_task_key,
    u.task_key AS task_key, u.user_name AS user_name
  FROM (SELECT request_key, task_key, unnest(task_users) AS u FROM cur_tasks WHERE task_users IS NOT NULL)
),
cur_sheets AS (
  SELECT * FROM timesheets QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
owners AS (
  SELECT DISTINCT timesheet_key, user_name FROM cur_sheets
)
SELECT u.user_name, u.n_assignments,
  (SELECT min(o.user_name) FROM owners o WHERE o.user_name IS NOT NULL
     AND lower(regexp_replace(o.user_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(u.user_name, '^\s+|\s+$', '', 'g'))) AS near_match
FROM (SELECT user_name, count(*) AS n_assignments FROM users_scan WHERE user_name IS NOT NULL GROUP BY 1) u
WHERE u.user_name NOT IN (SELECT user_name FROM owners WHERE user_name IS NOT NULL)
