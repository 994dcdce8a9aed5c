-- Daily totals over the eleven keys.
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
),
daily AS (
  SELECT project_full_name, project_number, task_id, work_date, user_name, service_code, service_description, task_name, campaign_name, client_name, task_key, coalesce(sum(actual_hours), 0.0) AS actual_hours FROM named WHERE project_full_name IS NOT NULL AND project_number IS NOT NULL AND task_id IS NOT NULL AND work_date IS NOT NULL AND user_name IS NOT NULL AND service_code IS NOT NULL AND service_description IS NOT NULL AND task_name IS NOT NULL AND campaign_name IS NOT NULL AND client_name IS NOT NULL AND task_key IS NOT NULL GROUP BY project_full_name, project_number, task_id, work_date, user_name, service_code, service_description, task_name, campaign_name, client_name, task_key
)
SELECT * FROM daily
