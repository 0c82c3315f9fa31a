-- One row per series and trading day between its first and last bar; the latest finite price is carried over.
WITH bars AS ({{dedup_bars}}),
days AS (SELECT "Date", row_number() OVER (ORDER BY "Date") AS day FROM (SELECT DISTINCT "Date" FROM bars)),
spans AS (SELECT source_file, min(day) AS first_day, max(day) AS last_day FROM bars JOIN days USING ("Date") GROUP BY source_file),
panel AS (
    SELECT s.source_file, d."Date", d.day, b.source_file IS NOT NULL AS has_bar, b."Volume",
           CASE WHEN isfinite(b."Adj_Close") THEN b."Adj_Close" END AS price
    FROM spans s
    JOIN days d ON d.day BETWEEN s.first_day AND s.last_day
    LEFT JOIN bars b ON b.source_file = s.source_file AND b."Date" = d."Date"
)
SELECT source_file, "Date", has_bar, "Volume",
       last_value(price IGNORE NULLS) OVER w AS "Adj_Close",
       day - last_value(CASE WHEN price IS NOT NULL THEN day END IGNORE NULLS) OVER w AS price_age
FROM panel
WINDOW w AS (PARTITION BY source_file ORDER BY day)
