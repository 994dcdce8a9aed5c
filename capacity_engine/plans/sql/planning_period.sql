-- Planning period of each landing-run day.
SELECT run_date,
  CAST(CASE WHEN day(run_date) <= 14 THEN date_trunc('month', run_date) + INTERVAL 14 DAY ELSE last_day(run_date) + INTERVAL 1 DAY END AS TIMESTAMP) AS period_start,
  CAST(CASE WHEN day(run_date) <= 14 THEN last_day(run_date) ELSE last_day(run_date) + INTERVAL 14 DAY END AS TIMESTAMP) AS period_end
FROM (SELECT DISTINCT CAST(fetched_at AS DATE) AS run_date FROM fetch_log WHERE fetched_at IS NOT NULL)
