-- Task assignments with estimates.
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
cur_sheets AS (
  SELECT * FROM timesheets QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
entries_raw AS (
  SELECT timesheet_key, request_key, CAST(p.i - 1 AS INTEGER) AS entry_pos,
    time_entries[p.i].timeSheetKey AS time_sheet_key, time_entries[p.i].projectFullName AS project_full_name,
    time_entries[p.i].projectNumber AS project_number, time_entries[p.i].taskID AS task_id,
    time_entries[p.i].workDate AS work_date, time_entries[p.i].serviceCode AS service_code,
    time_entries[p.i].serviceDescription AS service_description, time_entries[p.i].taskName AS task_name,
    time_entries[p.i].campaignName AS campaign_name, time_entries[p.i].clientName AS client_name,
    time_entries[p.i].taskKey AS task_key, time_entries[p.i].actualHours AS actual_hours
  FROM cur_sheets, LATERAL (SELECT unnest(range(1, len(time_entries) + 1)) AS i) p
  WHERE time_entries IS NOT NULL
),
owners AS (
  SELECT DISTINCT timesheet_key, user_name FROM cur_sheets
),
named AS (
  SELECT e.time_sheet_key, o.user_name, e.project_full_name, e.project_number, e.task_id, e.work_date,
    e.service_code, e.service_description, e.task_name, e.campaign_name, e.client_name, e.task_key, e.actual_hours
  FROM entries_raw e LEFT JOIN owners o ON e.time_sheet_key = o.timesheet_key
),
daily AS (
  SELECT project_full_name, project_number, task_id, work_date, user_name, service_code, service_description, task_name, campaign_name, client_name, task_key, coalesce(sum(actual_hours), 0.0) AS actual_hours FROM named WHERE project_full_name IS NOT NULL AND project_number IS NOT NULL AND task_id IS NOT NULL AND work_date IS NOT NULL AND user_name IS NOT NULL AND service_code IS NOT NULL AND service_description IS NOT NULL AND task_name IS NOT NULL AND campaign_name IS NOT NULL AND client_name IS NOT NULL AND task_key IS NOT NULL GROUP BY project_full_name, project_number, task_id, work_date, user_name, service_code, service_description, task_name, campaign_name, client_name, task_key
),
client_est AS (
  SELECT user_name, task_name, client_name, avg(actual_hours) AS estimate FROM daily GROUP BY ALL
),
ute AS (
  SELECT user_name, task_name, avg(estimate) AS estimate FROM client_est GROUP BY ALL
)
SELECT a.project_number, a.task_key, a.task_name, a.user_name, e.estimate
FROM assign a LEFT JOIN ute e ON e.user_name = a.user_name AND e.task_name = a.task_name
