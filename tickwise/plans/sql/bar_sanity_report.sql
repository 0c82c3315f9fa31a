-- Bars failing a consistency or plausibility check; comparisons apply to finite values only.
WITH c AS (
    SELECT source_file, line_no,
           list_filter([
               CASE WHEN isfinite("High") AND isfinite("Low") AND "High" < "Low" THEN 'high_low' END,
               CASE WHEN isfinite("Open") AND isfinite("Low") AND isfinite("High")
                         AND ("Open" < "Low" OR "Open" > "High") THEN 'open_range' END,
               CASE WHEN isfinite("Close") AND isfinite("Low") AND isfinite("High")
                         AND ("Close" < "Low" OR "Close" > "High") THEN 'close_range' END,
               CASE WHEN (isfinite("Open") AND "Open" <= 0) OR (isfinite("High") AND "High" <= 0)
                         OR (isfinite("Low") AND "Low" <= 0) OR (isfinite("Close") AND "Close" <= 0)
                         OR (isfinite("Adj_Close") AND "Adj_Close" <= 0) THEN 'non_positive_price' END,
               CASE WHEN isfinite("Volume") AND "Volume" < 0 THEN 'negative_volume' END,
               CASE WHEN NOT isfinite("Open") OR NOT isfinite("High") OR NOT isfinite("Low")
                         OR NOT isfinite("Close") OR NOT isfinite("Adj_Close") OR NOT isfinite("Volume")
                    THEN 'non_finite' END
           ], lambda x: x IS NOT NULL) AS failed
    FROM ({{bars}})
)
SELECT source_file, line_no, failed FROM c WHERE len(failed) > 0
