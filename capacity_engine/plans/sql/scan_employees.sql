-- Current staff-list rows, one per listed key.
WITH
cur_employees AS (
  SELECT * FROM employees QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_key)
)
SELECT employee_key, page_key FROM cur_employees
