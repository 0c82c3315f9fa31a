-- Files whose dated lines step back in time when walked in line order.
WITH w AS (
    SELECT source_file, line_no, "Date",
           lag("Date") OVER (PARTITION BY source_file ORDER BY line_no) AS prev
    FROM ({{bars}})
    WHERE "Date" IS NOT NULL
)
SELECT source_file,
       count(*) FILTER (WHERE "Date" < prev) AS steps_back,
       min(line_no) FILTER (WHERE "Date" < prev) AS first_step_line,
       min("Date") AS min_date,
       max("Date") AS max_date
FROM w
GROUP BY source_file
HAVING count(*) FILTER (WHERE "Date" < prev) > 0
