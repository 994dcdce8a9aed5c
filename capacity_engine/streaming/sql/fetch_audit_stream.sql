-- Running fetch audit after the whole log.
SELECT endpoint, status_code, count(*) AS n_requests, CAST(sum(elapsed_ms) AS BIGINT) AS total_elapsed_ms,
  max(elapsed_ms) AS max_elapsed_ms FROM fetch_log GROUP BY endpoint, status_code
