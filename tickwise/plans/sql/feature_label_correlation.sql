-- Pearson correlation of each feature with the label per asset class and over all rows;
-- NULL when fewer than two rows or a variance is zero.
WITH t AS (
    SELECT s.security_name, t.features[1] AS x1, t.features[2] AS x2, t.label AS y
    FROM ({{training_rows}}) t
    JOIN ({{stats}}) s ON s.source_file = t.source_file AND s.line_no = t.line_no
),
g AS (
    SELECT CASE WHEN grouping(security_name) = 1 THEN 'all' ELSE security_name END AS security_name,
           count(*) AS n, corr(x1, y) AS c1, corr(x2, y) AS c2,
           var_pop(x1) AS v1, var_pop(x2) AS v2, var_pop(y) AS vy
    FROM t
    GROUP BY ROLLUP (security_name)
)
SELECT security_name, n,
       CASE WHEN n >= 2 AND vy > 0 AND v1 > 0 THEN c1 END AS corr_vol_avg,
       CASE WHEN n >= 2 AND vy > 0 AND v2 > 0 THEN c2 END AS corr_adj_med
FROM g
