-- Timesheet keys with several owner names.
WITH
cur_sheets AS (
  SELECT * FROM timesheets QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
)
SELECT timesheet_key, CAST(count(*) AS INTEGER) AS n_names,
  list_sort(list(user_name)) AS names,
  list_sort(list(user_name) FILTER (WHERE is_current)) AS current_names
FROM (SELECT DISTINCT timesheet_key, user_name,
        (timesheet_key, user_name) IN (SELECT (timesheet_key, user_name) FROM cur_sheets) AS is_current
      FROM timesheets WHERE user_name IS NOT NULL)
GROUP BY timesheet_key HAVING count(*) >= 2
