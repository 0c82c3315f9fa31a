-- Every listed file with its header check, line counts and ingest outcome.
WITH layout AS ({{file_layout}}),
lines AS (SELECT file_path, count(*) AS line_count FROM price_rows GROUP BY file_path),
outcome AS (
    SELECT file_path,
           count(*) FILTER (WHERE bad_fields > 0) AS quarantined_lines,
           count(*) FILTER (WHERE bad_fields = 0) AS bar_rows
    FROM ({{typed_lines}})
    GROUP BY file_path
)
SELECT l.file_path, l.asset_dir, l.file_name, l.header_ok,
       CASE WHEN l.header_ok AND l.names = ['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume'] THEN 'standard'
            WHEN l.header_ok THEN 'permuted' ELSE 'rejected' END AS header_order,
       CAST(coalesce(n.line_count, 0) AS BIGINT) AS line_count,
       CAST(coalesce(o.quarantined_lines, 0) AS BIGINT) AS quarantined_lines,
       CAST(coalesce(o.bar_rows, 0) AS BIGINT) AS bar_rows
FROM layout l
LEFT JOIN lines n ON n.file_path = l.file_path
LEFT JOIN outcome o ON o.file_path = l.file_path
