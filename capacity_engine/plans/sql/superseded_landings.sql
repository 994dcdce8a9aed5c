-- Landing keys landed more than once.
SELECT 'employees' AS table_name, page_key AS landing_key, count(DISTINCT fetched_at) AS n_landings, max(fetched_at) AS latest_fetched_at,
  count(*) FILTER (WHERE fetched_at < mx) AS superseded_rows, count(*) FILTER (WHERE fetched_at = mx) AS current_rows
FROM (SELECT *, max(fetched_at) OVER (PARTITION BY page_key) AS mx FROM employees) GROUP BY page_key HAVING count(DISTINCT fetched_at) >= 2
UNION ALL
SELECT 'timesheets' AS table_name, request_key AS landing_key, count(DISTINCT fetched_at) AS n_landings, max(fetched_at) AS latest_fetched_at,
  count(*) FILTER (WHERE fetched_at < mx) AS superseded_rows, count(*) FILTER (WHERE fetched_at = mx) AS current_rows
FROM (SELECT *, max(fetched_at) OVER (PARTITION BY request_key) AS mx FROM timesheets) GROUP BY request_key HAVING count(DISTINCT fetched_at) >= 2
UNION ALL
SELECT 'project_report' AS table_name, page_key AS landing_key, count(DISTINCT fetched_at) AS n_landings, max(fetched_at) AS latest_fetched_at,
  count(*) FILTER (WHERE fetched_at < mx) AS superseded_rows, count(*) FILTER (WHERE fetched_at = mx) AS current_rows
FROM (SELECT *, max(fetched_at) OVER (PARTITION BY page_key) AS mx FROM project_report) GROUP BY page_key HAVING count(DISTINCT fetched_at) >= 2
UNION ALL
SELECT 'project_tasks' AS table_name, request_key AS landing_key, count(DISTINCT fetched_at) AS n_landings, max(fetched_at) AS latest_fetched_at,
  count(*) FILTER (WHERE fetched_at < mx) AS superseded_rows, count(*) FILTER (WHERE fetched_at = mx) AS current_rows
FROM (SELECT *, max(fetched_at) OVER (PARTITION BY request_key) AS mx FROM project_tasks) GROUP BY request_key HAVING count(DISTINCT fetched_at) >= 2
UNION ALL
SELECT 'task_status' AS table_name, request_key AS landing_key, count(DISTINCT fetched_at) AS n_landings, max(fetched_at) AS latest_fetched_at,
  count(*) FILTER (WHERE fetched_at < mx) AS superseded_rows, count(*) FILTER (WHERE fetched_at = mx) AS current_rows
FROM (SELECT *, max(fetched_at) OVER (PARTITION BY request_key) AS mx FROM task_status) GROUP BY request_key HAVING count(DISTINCT fetched_at) >= 2
