-- One row per request id: the earliest arrival (ties: logged_at, url, method),
-- the number of rows logged for it and its latest arrival.
SELECT request_id, received_at, logged_at, client_id, method, url, copies, last_received_at
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY received_at, logged_at, url, method, client_id NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY request_id) AS copies,
           max(received_at) OVER (PARTITION BY request_id) AS last_received_at
    FROM score_requests
)
WHERE rn = 1
