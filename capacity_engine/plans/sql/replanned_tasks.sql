-- Task keys whose plan or assignees differ between a project's two latest landings.
WITH
landings AS (
  SELECT DISTINCT request_key, fetched_at FROM project_tasks
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) AS r FROM landings
),
pair AS (
  SELECT request_key, max(fetched_at) FILTER (WHERE r = 1) AS latest_fetched_at,
    max(fetched_at) FILTER (WHERE r = 2) AS previous_fetched_at
  FROM ranked GROUP BY request_key HAVING count(*) FILTER (WHERE r <= 2) = 2
),
states AS (
  SELECT t.request_key, t.task_key, t.fetched_at,
    list_sort(list(DISTINCT {'n': t.task_name, 's': t.plan_start, 'c': t.plan_complete, 'a': t.act_start,
      'u': list_sort(coalesce(list_transform(t.task_users, lambda x: x.user_name), []::VARCHAR[]), 'ASC', 'NULLS FIRST')})) AS st
  FROM project_tasks t JOIN pair p ON p.request_key = t.request_key
  WHERE t.fetched_at = p.latest_fetched_at OR t.fetched_at = p.previous_fetched_at
  GROUP BY t.request_key, t.task_key, t.fetched_at
),
l AS (SELECT s.* FROM states s JOIN pair p ON p.request_key = s.request_key AND s.fetched_at = p.latest_fetched_at),
pr AS (SELECT s.* FROM states s JOIN pair p ON p.request_key = s.request_key AND s.fetched_at = p.previous_fetched_at)
SELECT regexp_replace(k.request_key, '\.0+$', '') AS project_number, k.request_key, k.task_key,
  CASE WHEN pr.st IS NULL THEN 'added' WHEN l.st IS NULL THEN 'removed' ELSE 'changed' END AS change,
  p.previous_fetched_at, p.latest_fetched_at
FROM (SELECT request_key, task_key FROM l UNION SELECT request_key, task_key FROM pr) k
JOIN pair p ON p.request_key = k.request_key
LEFT JOIN l ON l.request_key = k.request_key AND l.task_key = k.task_key
LEFT JOIN pr ON pr.request_key = k.request_key AND pr.task_key = k.task_key
WHERE l.st IS NULL OR pr.st IS NULL OR l.st <> pr.st
