-- One row per series: coverage dates, counts, feature coverage and mean finite volume.
SELECT source_file,
       any_value(symbol) AS symbol,
       any_value(security_name) AS security_name,
       count(*) AS bars,
       count(DISTINCT "Date") AS distinct_dates,
       min("Date") AS first_date,
       max("Date") AS last_date,
       count(*) FILTER (WHERE vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL) AS feature_rows,
       avg(CASE WHEN isfinite("Volume") THEN "Volume" END) AS avg_volume
FROM ({{stats}})
GROUP BY source_file
