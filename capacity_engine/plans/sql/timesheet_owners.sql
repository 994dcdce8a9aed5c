-- Distinct timesheet owners.
WITH
cur_sheets AS (
  SELECT * FROM timesheets QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
owners AS (
  SELECT DISTINCT timesheet_key, user_name FROM cur_sheets
)
SELECT * FROM owners
