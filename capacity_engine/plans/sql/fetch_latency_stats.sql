-- Request figures per endpoint.
SELECT endpoint, count(*) AS n_requests,
  count(*) FILTER (WHERE status_code = 200) AS n_ok,
  count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS n_failed,
  count(*) FILTER (WHERE status_code IS NULL) AS n_timeouts,
  avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM fetch_log GROUP BY endpoint
