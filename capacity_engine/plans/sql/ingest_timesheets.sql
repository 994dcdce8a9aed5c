-- Entry table after ingesting the timesheet landings.
WITH
cur_sheets AS (
  SELECT * FROM timesheets QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
),
entries_raw AS (
  SELECT timesheet_key, request_key, CAST(p.i - 1 AS INTEGER) AS entry_pos,
    time_entries[p.i].timeSheetKey AS time_sheet_key, time_entries[p.i].projectFullName AS project_full_name,
    time_entries[p.i].projectNumber AS project_number, time_entries[p.i].taskID AS task_id,
    time_entries[p.i].workDate AS work_date, time_entries[p.i].serviceCode AS service_code,
    time_entries[p.i].serviceDescription AS service_description, time_entries[p.i].taskName AS task_name,
    time_entries[p.i].campaignName AS campaign_name, time_entries[p.i].clientName AS client_name,
    time_entries[p.i].taskKey AS task_key, time_entries[p.i].actualHours AS actual_hours
  FROM cur_sheets, LATERAL (SELECT unnest(range(1, len(time_entries) + 1)) AS i) p
  WHERE time_entries IS NOT NULL
)
SELECT * REPLACE (CASE WHEN regexp_full_match(work_date, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(regexp_extract(work_date, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || coalesce(nullif(regexp_extract(work_date, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS work_date) FROM entries_raw
