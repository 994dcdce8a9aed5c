-- Employee keys listed twice or more.
WITH
cur_employees AS (
  SELECT * FROM employees QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_key)
)
SELECT employee_key, count(*) AS n_listed FROM cur_employees GROUP BY 1 HAVING count(*) > 1
