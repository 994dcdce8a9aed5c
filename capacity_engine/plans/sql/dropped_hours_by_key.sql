-- Entries and hours lost to each missing daily key.
WITH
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
)
SELECT 'project_full_name' AS key_name, count(*) FILTER (WHERE project_full_name IS NULL) AS n_entries, coalesce(sum(actual_hours) FILTER (WHERE project_full_name IS NULL), 0.0) AS hours FROM named
UNION ALL
SELECT 'project_number' AS key_name, count(*) FILTER (WHERE project_number IS NULL) AS n_entries, coalesce(sum(actual_hours) FILTER (WHERE project_number IS NULL), 0.0) AS hours FROM named
UNION ALL
SELECT 'task_id' AS key_name, count(*) FILTER (WHERE task_id IS NULL) AS n_entries, coalesce(sum(actual_hours) FILTER (WHERE task_id IS NULL), 0.0) AS hours FROM named
UNION ALL
SELECT 'work_date' AS key_name, count(*) FILTER (WHERE work_date IS NULL) AS n_entries, coalesce(sum(actual_hours) FILTER (WHERE work_date IS NULL), 0.0) AS hours FROM named
UNION ALL
SELECT 'user_name' AS key_name, count(*) FILTER (WHERE user_name IS NULL) AS n_entries, coalesce(sum(actual_hours) FILTER (WHERE user_name IS NULL), 0.0) AS hours FROM named
UNION ALL
SELECT 'service_code' AS key_name, count(*) FILTER (WHERE service_code IS NULL) AS n_entries, coalesce(sum(actual_hours) FILTER (WHERE service_code IS NULL), 0.0) AS hours FROM named
UNION ALL
SELECT 'service_description' AS key_name, count(*) FILTER (WHERE service_description IS NULL) AS n_entries, coalesce(sum(actual_hours) FILTER (WHERE service_description IS NULL), 0.0) AS hours FROM named
UNION ALL
SELECT 'task_name' AS key_name, count(*) FILTER (WHERE task_name IS NULL) AS n_entries, coalesce(sum(actual_hours) FILTER (WHERE task_name IS NULL), 0.0) AS hours FROM named
UNION ALL
SELECT 'campaign_name' AS key_name, count(*) FILTER (WHERE campaign_name IS NULL) AS n_entries, coalesce(sum(actual_hours) FILTER (WHERE campaign_name IS NULL), 0.0) AS hours FROM named
UNION ALL
SELECT 'client_name' AS key_name, count(*) FILTER (WHERE client_name IS NULL) AS n_entries, coalesce(sum(actual_hours) FILTER (WHERE client_name IS NULL), 0.0) AS hours FROM named
UNION ALL
SELECT 'task_key' AS key_name, count(*) FILTER (WHERE task_key IS NULL) AS n_entries, coalesce(sum(actual_hours) FILTER (WHERE task_key IS NULL), 0.0) AS hours FROM named
