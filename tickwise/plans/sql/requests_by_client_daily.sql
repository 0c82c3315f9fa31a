-- Requests per UTC day and client over first arrivals, prediction calls among them,
-- and the client's share of the day.
WITH d AS (
    SELECT CAST(received_at AS DATE) AS day, client_id,
           count(*) AS requests,
           count(*) FILTER (WHERE method = 'GET' AND split_part(url, '?', 1) = '/predict') AS predict_requests
    FROM ({{first_arrivals}})
    GROUP BY CAST(received_at AS DATE), client_id
)
SELECT day, client_id, requests, predict_requests,
       requests / sum(requests) OVER (PARTITION BY day) AS share
FROM d
