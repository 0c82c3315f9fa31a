-- Registry rows that ever serve (valid forest or pipeline metadata, activated, and not
-- outranked by a larger model_id activated at the same instant), the interval they serve,
-- and the distinct prediction requests received in it.
WITH p AS ({{model_registry_params}}),
s AS (
    SELECT p.model_id, p.model_path, m.activated_at
    FROM p JOIN model_registry m ON m.model_id = p.model_id
    WHERE p.valid AND p.kind IS NOT NULL AND m.activated_at IS NOT NULL
),
w AS (
    SELECT * FROM s
    WHERE model_id = (SELECT max(model_id) FROM s s2 WHERE s2.activated_at = s.activated_at)
),
t AS (
    SELECT model_id, model_path, activated_at AS active_from,
           lead(activated_at) OVER (ORDER BY activated_at) AS active_to
    FROM w
)
SELECT t.model_id, t.model_path, t.active_from, t.active_to,
       (SELECT count(DISTINCT q.request_id) FROM ({{parsed_requests}}) q
        WHERE q.received_at >= t.active_from AND (t.active_to IS NULL OR q.received_at < t.active_to)) AS requests
FROM t
