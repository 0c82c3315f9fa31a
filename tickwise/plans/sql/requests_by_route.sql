-- Logged calls per route (url before '?') and method.
SELECT split_part(url, '?', 1) AS path, method, count(*) AS log_rows, count(DISTINCT request_id) AS distinct_requests
FROM score_requests
GROUP BY split_part(url, '?', 1), method
