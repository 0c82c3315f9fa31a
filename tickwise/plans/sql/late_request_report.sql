-- Lateness of log lines (logged_at - received_at, in seconds) per UTC day of logging.
WITH l AS (
    SELECT CAST(logged_at AS DATE) AS day,
           (epoch_us(logged_at) - epoch_us(received_at)) / 1000000.0 AS lag
    FROM score_requests
)
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE lag > 60) AS late_1m,
       count(*) FILTER (WHERE lag > 3600) AS late_1h,
       count(*) FILTER (WHERE lag > 86400) AS late_1d,
       CAST(max(lag) AS DOUBLE) AS max_lag_s
FROM l
GROUP BY day
