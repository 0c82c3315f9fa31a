-- Symbols held by two or more listed files.
SELECT split_part(file_name, '.', 1) AS symbol, count(*) AS files, list_sort(list(file_path)) AS file_paths
FROM price_files
GROUP BY split_part(file_name, '.', 1)
HAVING count(*) >= 2
