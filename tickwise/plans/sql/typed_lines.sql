-- Every line of an accepted file with its seven typed columns and the number
-- of fields whose text could not be read.
SELECT file_path, line_no, symbol, security_name,
       max(date_value) FILTER (WHERE name = 'Date') AS "Date",
       max(number_value) FILTER (WHERE name = 'Open') AS "Open",
       max(number_value) FILTER (WHERE name = 'High') AS "High",
       max(number_value) FILTER (WHERE name = 'Low') AS "Low",
       max(number_value) FILTER (WHERE name = 'Close') AS "Close",
       max(number_value) FILTER (WHERE name = 'Adj Close') AS "Adj_Close",
       max(number_value) FILTER (WHERE name = 'Volume') AS "Volume",
       CAST(count(*) FILTER (WHERE bad) AS INTEGER) AS bad_fields
FROM ({{field_checks}})
GROUP BY file_path, line_no, symbol, security_name
