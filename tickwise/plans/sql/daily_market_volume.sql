-- Per asset class and trading day, over one bar per series and date: active series,
-- total finite volume (0 if none) and the exact median of finite adjusted closes.
WITH g AS (
    SELECT security_name, "Date",
           count(*) AS series,
           coalesce(sum(CASE WHEN isfinite("Volume") THEN "Volume" END), 0.0) AS total_volume,
           list_sort(list("Adj_Close") FILTER (WHERE isfinite("Adj_Close"))) AS sa
    FROM ({{dedup_bars}})
    GROUP BY security_name, "Date"
)
SELECT security_name, "Date", series, total_volume,
       CASE WHEN len(sa) = 0 THEN NULL
            WHEN len(sa) % 2 = 1 THEN sa[len(sa) // 2 + 1]
            ELSE (sa[len(sa) // 2] + sa[len(sa) // 2 + 1]) / 2 END AS median_adj_close
FROM g
