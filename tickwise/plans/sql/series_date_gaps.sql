-- Gaps of at least 5 calendar days between consecutive distinct dates of a series.
WITH d AS (
    SELECT DISTINCT source_file, "Date" FROM ({{bars}}) WHERE "Date" IS NOT NULL
),
w AS (
    SELECT source_file, lag("Date") OVER (PARTITION BY source_file ORDER BY "Date") AS gap_start, "Date" AS gap_end
    FROM d
)
SELECT source_file, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM w
WHERE gap_start IS NOT NULL AND gap_end - gap_start >= 5
