-- Request audit without bodies.
SELECT request_id, endpoint, request_key, fetched_at, status_code, reason, elapsed_ms, coalesce(status_code = 200, false) AS ok FROM fetch_log
