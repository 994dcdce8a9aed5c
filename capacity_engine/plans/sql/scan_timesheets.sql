-- Timesheet headers of current landings.
WITH
cur_sheets AS (
  SELECT * FROM timesheets QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
)
SELECT timesheet_key, request_key, user_name,
  CASE WHEN regexp_full_match(week_start, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(week_start AS DATE) END AS week_start,
  sheet_status, CAST(len(time_entries) AS INTEGER) AS n_entries FROM cur_sheets
