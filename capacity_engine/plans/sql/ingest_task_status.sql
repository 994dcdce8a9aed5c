-- Completion table after ingesting the completion landings.
WITH
cur_status AS (
  SELECT * FROM task_status QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
status_scan AS (
  SELECT regexp_replace(request_key, '\.0+$', '') AS project_number, request_key, task_key, CASE WHEN regexp_full_match(act_complete, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(act_complete, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(act_complete, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS act_complete FROM cur_status
)
SELECT * FROM status_scan
