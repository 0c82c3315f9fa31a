-- Rows and distinct series of the published bars and stats tables.
SELECT 'bars' AS table_name, count(*) AS row_count, count(DISTINCT source_file) AS series_count FROM ({{bars}})
UNION ALL
SELECT 'stats' AS table_name, count(*) AS row_count, count(DISTINCT source_file) AS series_count FROM ({{stats}})
