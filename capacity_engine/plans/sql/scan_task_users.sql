-- Assignee records of current planned tasks.
WITH
cur_tasks AS (
  SELECT * FROM project_tasks QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
users_scan AS (
  SELECT regexp_replace(request_key, '\.0+$', '') AS project_number, task_key AS row_task_key,
    u.task_key AS task_key, u.user_name AS user_name
  FROM (SELECT request_key, task_key, unnest(task_users) AS u FROM cur_tasks WHERE task_users IS NOT NULL)
)
SELECT * FROM users_scan
