-- One bar per series and date: the one on the largest line.
SELECT symbol, security_name, source_file, line_no, "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume"
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, "Date" ORDER BY line_no DESC) AS rn
    FROM ({{bars}})
    WHERE "Date" IS NOT NULL
)
WHERE rn = 1
