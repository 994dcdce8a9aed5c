-- Employee table after ingesting the staff-list pages.
WITH
cur_employees AS (
  SELECT * FROM employees QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_key)
)
SELECT employee_key, page_key FROM cur_employees
