-- Distinct raw project numbers with their normal form.
SELECT raw, regexp_replace(raw, '\.0+$', '') AS normalized FROM (
  SELECT project_number AS raw FROM project_report UNION SELECT request_key FROM project_tasks
  UNION SELECT project_number FROM project_tasks UNION SELECT request_key FROM task_status
  UNION SELECT unnest(time_entries).projectNumber FROM timesheets) WHERE raw IS NOT NULL
