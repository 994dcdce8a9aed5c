-- Quota status per attempt.
WITH
attempts AS (
  SELECT attempt_id, arg_min(quota_key, (logged_at, ts, quota_key)) AS quota_key, arg_min(ts, (logged_at, ts, quota_key)) AS ts FROM api_attempts GROUP BY attempt_id
),
status AS (
  SELECT attempt_id, quota_key, ts, count(*) OVER w AS n,
    CAST(greatest(5 - count(*) OVER w, 0) AS INTEGER) AS remaining,
    CASE WHEN count(*) OVER w >= 5 THEN min(ts) OVER w + INTERVAL 15 MINUTE END AS retry_at
  FROM attempts
  WINDOW w AS (PARTITION BY quota_key ORDER BY ts RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND CURRENT ROW)
)
SELECT * FROM status
