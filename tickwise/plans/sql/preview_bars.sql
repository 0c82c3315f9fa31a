-- The first ten bars by source_file, Date (NULL last) and line_no.
SELECT * FROM ({{bars}}) ORDER BY source_file, "Date" ASC NULLS LAST, line_no LIMIT 10
