-- Requests and records the plan cannot use.
WITH
cur_sheets AS (
  SELECT * FROM timesheets QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
cur_report AS (
  SELECT * FROM project_report QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_key)
)
SELECT endpoint, request_key, CAST(NULL AS VARCHAR) AS record_key, 'http_status' AS reject_reason
FROM fetch_log WHERE status_code IS NULL OR status_code <> 200
UNION ALL SELECT endpoint, request_key, NULL, 'unusable_body' FROM fetch_log WHERE status_code = 200 AND body IS NOT NULL
UNION ALL SELECT 'time', request_key, timesheet_key, 'no_entries' FROM cur_sheets WHERE time_entries IS NULL OR len(time_entries) = 0
UNION ALL SELECT 'report', page_key, CAST(report_pos AS VARCHAR), 'no_project_number' FROM cur_report WHERE project_number IS NULL
