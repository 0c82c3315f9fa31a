-- Both 30-row features with frames taken in line order within each file.
WITH f AS (
    SELECT source_file, line_no,
           CASE WHEN isfinite("Volume") THEN "Volume" END AS v,
           CASE WHEN isfinite("Adj_Close") THEN "Adj_Close" END AS a
    FROM ({{bars}})
),
w AS (
    SELECT *, count(v) OVER win AS nv, avg(v) OVER win AS mv,
           list_sort(list(a) FILTER (WHERE a IS NOT NULL) OVER win) AS sa
    FROM f
    WINDOW win AS (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT source_file, line_no,
       CASE WHEN nv = 30 THEN mv END AS vol_moving_avg,
       CASE WHEN len(sa) = 30 THEN (sa[15] + sa[16]) / 2 END AS adj_close_rolling_med
FROM w
