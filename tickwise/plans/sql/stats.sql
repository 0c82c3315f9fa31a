-- The stats table: bars plus the 30-row trailing mean of Volume and the exact
-- 30-row trailing median of Adj Close (mean of the 15th and 16th smallest),
-- each NULL unless the frame holds 30 rows with finite values.
WITH b AS ({{bars}}),
f AS (
    SELECT *,
           CASE WHEN isfinite("Volume") THEN "Volume" END AS v,
           CASE WHEN isfinite("Adj_Close") THEN "Adj_Close" END AS a
    FROM b
),
w AS (
    SELECT *,
           count(v) OVER win AS nv,
           avg(v) OVER win AS mv,
           list_sort(list(a) FILTER (WHERE a IS NOT NULL) OVER win) AS sa
    FROM f
    WINDOW win AS (PARTITION BY source_file ORDER BY "Date" ASC NULLS LAST, line_no
                   ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT symbol, security_name, source_file, line_no, "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume",
       CASE WHEN nv = 30 THEN mv END AS vol_moving_avg,
       CASE WHEN len(sa) = 30 THEN (sa[15] + sa[16]) / 2 END AS adj_close_rolling_med
FROM w
