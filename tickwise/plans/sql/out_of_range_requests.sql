-- Per UTC day, valid requests and those with a feature outside its training range.
WITH t AS ({{training_rows}}),
b AS (
    SELECT min(features[1]) AS lo1, max(features[1]) AS hi1, min(features[2]) AS lo2, max(features[2]) AS hi2 FROM t
),
p AS (SELECT * FROM ({{parsed_requests}}) WHERE error IS NULL)
SELECT CAST(p.received_at AS DATE) AS day,
       count(*) AS valid,
       count(*) FILTER (WHERE p.vol_moving_avg < b.lo1 OR p.vol_moving_avg > b.hi1
                          OR p.adj_close_rolling_med < b.lo2 OR p.adj_close_rolling_med > b.hi2) AS out_of_range,
       count(*) FILTER (WHERE p.vol_moving_avg < b.lo1 OR p.vol_moving_avg > b.hi1
                          OR p.adj_close_rolling_med < b.lo2 OR p.adj_close_rolling_med > b.hi2) / count(*) AS share
FROM p, b
GROUP BY CAST(p.received_at AS DATE)
