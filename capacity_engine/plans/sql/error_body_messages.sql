-- Kind, error and message of logged bodies.
SELECT request_id, endpoint, status_code, body_kind,
  CASE WHEN body_kind = 'json' AND json_type(body, '$.error') = 'VARCHAR' THEN json_extract_string(body, '$.error') END AS error,
  CASE WHEN body_kind = 'json' AND json_type(body, '$.message') = 'VARCHAR' THEN json_extract_string(body, '$.message') END AS message
FROM (SELECT *, CASE WHEN regexp_full_match(body, '\s*') THEN 'empty'
    WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN 'json'
    WHEN regexp_matches(body, '^\s*<') THEN 'html' ELSE 'text' END AS body_kind
  FROM fetch_log WHERE body IS NOT NULL)
