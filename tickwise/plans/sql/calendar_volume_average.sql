-- Mean finite Volume over the bars of the trailing 30 calendar days of each dated bar.
WITH b AS (
    SELECT source_file, line_no, "Date", CASE WHEN isfinite("Volume") THEN "Volume" END AS v
    FROM ({{bars}})
    WHERE "Date" IS NOT NULL
)
SELECT source_file, line_no, "Date",
       count(*) OVER w AS bars_in_frame,
       avg(v) OVER w AS vol_avg_30d
FROM b
WINDOW w AS (PARTITION BY source_file ORDER BY "Date" RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
