-- One row per field of every line of an accepted file: its header name, the
-- raw text, the parsed value (date or double) and whether the text is bad.
-- Missing-value tokens give NULL; numbers in decimal or exponent form and
-- inf, -inf, Infinity give doubles; Date must be yyyy-MM-dd.
WITH layout AS ({{file_layout}}),
fields AS (
    SELECT r.file_path, r.line_no, l.symbol, l.security_name, h.name,
           [r.date, r.open, r.high, r.low, r.close, r.adj_close, r.volume][list_position(l.names, h.name)] AS raw
    FROM price_rows r
    JOIN layout l ON r.file_path = l.file_path AND l.header_ok
    CROSS JOIN (VALUES ('Date'), ('Open'), ('High'), ('Low'), ('Close'), ('Adj Close'), ('Volume')) h(name)
),
trimmed AS (
    SELECT *, trim(raw, chr(32) || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)) AS t FROM fields
),
classified AS (
    SELECT *,
           (raw IS NULL OR t = '' OR t IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
                                           '#N/A', '#NA', 'None', '<NA>')) AS missing,
           regexp_full_match(t, '-?inf|Infinity') AS is_inf,
           regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_num,
           regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS is_date_text
    FROM trimmed
)
SELECT file_path, line_no, symbol, security_name, name, raw,
       CASE WHEN name = 'Date' AND NOT missing AND is_date_text THEN TRY_CAST(t AS DATE) END AS date_value,
       CASE WHEN name = 'Date' OR missing THEN NULL
            WHEN is_inf THEN CASE WHEN t LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
            WHEN is_num THEN TRY_CAST(t AS DOUBLE) END AS number_value,
       CASE WHEN missing THEN false
            WHEN name = 'Date' THEN NOT is_date_text OR TRY_CAST(t AS DATE) IS NULL
            ELSE NOT (is_inf OR is_num) END AS bad
FROM classified
