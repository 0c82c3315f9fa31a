-- Monthly bars of every series from its daily ones; only finite values count.
SELECT source_file, CAST(date_trunc('month', "Date") AS DATE) AS month,
       min(symbol) AS symbol, min(security_name) AS security_name, count(*) AS bars,
       arg_min("Open", "Date") FILTER (WHERE isfinite("Open")) AS "Open",
       max("High") FILTER (WHERE isfinite("High")) AS "High",
       min("Low") FILTER (WHERE isfinite("Low")) AS "Low",
       arg_max("Close", "Date") FILTER (WHERE isfinite("Close")) AS "Close",
       arg_max("Adj_Close", "Date") FILTER (WHERE isfinite("Adj_Close")) AS "Adj_Close",
       sum("Volume") FILTER (WHERE isfinite("Volume")) AS "Volume"
FROM ({{dedup_bars}})
GROUP BY ALL
