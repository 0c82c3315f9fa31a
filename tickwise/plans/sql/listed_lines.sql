-- Lines of the archive whose file is listed.
SELECT file_path, line_no, date, open, high, low, close, adj_close, volume
FROM price_rows
WHERE file_path IN (SELECT file_path FROM price_files)
