-- One row per listed price file: symbol, asset class, and for a header that
-- is a permutation of the seven standard names, the 1-based field index of
-- each name (names trimmed of white space; case matters).
SELECT
    file_path,
    asset_dir,
    file_name,
    modified_at,
    split_part(file_name, '.', 1) AS symbol,
    CASE asset_dir WHEN 'stocks' THEN 'stocks' WHEN 'etfs' THEN 'ETFs' END AS security_name,
    names,
    coalesce(len(names) = 7
             AND list_sort(names) = list_sort(['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']),
             false) AS header_ok
FROM (
    SELECT *,
           list_transform(string_split(header, ','),
                          lambda x: trim(x, chr(32) || chr(9) || chr(13) || chr(10) || chr(12) || chr(11))) AS names
    FROM price_files
)
