-- Project table after ingesting the report pages.
WITH
cur_report AS (
  SELECT * FROM project_report QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_key)
),
report_scan AS (
  SELECT report_pos, regexp_replace(project_number, '\.0+$', '') AS project_number, project_number AS raw_project_number,
    CASE WHEN regexp_full_match(first_task_start_date, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(first_task_start_date, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(first_task_start_date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS first_task_start_date, project_name, client_name FROM cur_report
)
SELECT * FROM report_scan WHERE project_number IS NOT NULL AND first_task_start_date IS NOT NULL
