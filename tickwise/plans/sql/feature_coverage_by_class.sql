-- Series, bars, complete feature rows and finite volume per asset class and year.
SELECT security_name,
       CAST(year("Date") AS INTEGER) AS year,
       count(DISTINCT source_file) AS series,
       count(*) AS bars,
       count(*) FILTER (WHERE vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL) AS complete_rows,
       sum(CASE WHEN isfinite("Volume") THEN "Volume" END) AS total_volume
FROM ({{stats}})
WHERE "Date" IS NOT NULL
GROUP BY security_name, year("Date")
