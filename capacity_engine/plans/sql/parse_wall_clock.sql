-- Distinct raw timestamp texts with their wall clock.
SELECT raw, CASE WHEN regexp_full_match(raw, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(raw, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(raw, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS parsed FROM (
  SELECT first_task_start_date AS raw FROM project_report UNION SELECT plan_start FROM project_tasks
  UNION SELECT plan_complete FROM project_tasks UNION SELECT act_start FROM project_tasks
  UNION SELECT act_complete FROM task_status) WHERE raw IS NOT NULL
