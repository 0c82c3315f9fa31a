-- (series, date) pairs with more than one bar, as verbatim repeats or conflicting versions.
SELECT source_file, "Date",
       count(*) AS copies,
       count(DISTINCT ("Open", "High", "Low", "Close", "Adj_Close", "Volume")) AS distinct_versions,
       CASE WHEN count(DISTINCT ("Open", "High", "Low", "Close", "Adj_Close", "Volume")) = 1
            THEN 'repeat' ELSE 'conflict' END AS kind,
       min(line_no) AS first_line,
       max(line_no) AS last_line
FROM ({{bars}})
WHERE "Date" IS NOT NULL
GROUP BY source_file, "Date"
HAVING count(*) > 1
