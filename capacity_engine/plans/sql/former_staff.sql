-- Employees whose timesheet request is refused.
WITH
cur_employees AS (
  SELECT * FROM employees QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_key)
)
SELECT request_key AS employee_key, count(*) AS n_attempts, max(fetched_at) AS last_fetched_at,
  arg_max(body, fetched_at) FILTER (WHERE status_code = 400) AS last_message
FROM fetch_log WHERE endpoint = 'time' AND request_key IN (SELECT employee_key FROM cur_employees)
GROUP BY request_key
HAVING count(*) FILTER (WHERE status_code = 400) > 0 AND count(*) FILTER (WHERE status_code = 200) = 0
