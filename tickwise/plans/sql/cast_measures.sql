-- Typed fields of every line of accepted files; unreadable fields are NULL and counted.
SELECT file_path, line_no, "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume", bad_fields
FROM ({{typed_lines}})
