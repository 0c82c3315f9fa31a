-- The bars table: clean lines of accepted files, tagged with symbol and asset class.
SELECT symbol, security_name, file_path AS source_file, line_no,
       "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume"
FROM ({{typed_lines}})
WHERE bad_fields = 0
