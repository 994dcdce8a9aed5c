-- Exact repeated rows per landed table.
SELECT 'employees' AS table_name, (SELECT count(*) FROM employees) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)) AS n_distinct, (SELECT count(*) FROM employees) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)) AS n_repeated
UNION ALL
SELECT 'timesheets' AS table_name, (SELECT count(*) FROM timesheets) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM timesheets)) AS n_distinct, (SELECT count(*) FROM timesheets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM timesheets)) AS n_repeated
UNION ALL
SELECT 'project_report' AS table_name, (SELECT count(*) FROM project_report) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM project_report)) AS n_distinct, (SELECT count(*) FROM project_report) - (SELECT count(*) FROM (SELECT DISTINCT * FROM project_report)) AS n_repeated
UNION ALL
SELECT 'project_tasks' AS table_name, (SELECT count(*) FROM project_tasks) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM project_tasks)) AS n_distinct, (SELECT count(*) FROM project_tasks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM project_tasks)) AS n_repeated
UNION ALL
SELECT 'task_status' AS table_name, (SELECT count(*) FROM task_status) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM task_status)) AS n_distinct, (SELECT count(*) FROM task_status) - (SELECT count(*) FROM (SELECT DISTINCT * FROM task_status)) AS n_repeated
UNION ALL
SELECT 'fetch_log' AS table_name, (SELECT count(*) FROM fetch_log) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM fetch_log)) AS n_distinct, (SELECT count(*) FROM fetch_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fetch_log)) AS n_repeated
UNION ALL
SELECT 'api_attempts' AS table_name, (SELECT count(*) FROM api_attempts) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM api_attempts)) AS n_distinct, (SELECT count(*) FROM api_attempts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api_attempts)) AS n_repeated
