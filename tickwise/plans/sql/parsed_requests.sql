-- Prediction requests (GET of exactly /predict), one per request id from its first arrival,
-- with both features read from the query string: pairs split on '&', names and values
-- URL-decoded ('+' is a space), first pair of a name wins, values must be finite numbers.
WITH calls AS (
    SELECT *,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY received_at, logged_at, url, client_id NULLS FIRST) AS rn
    FROM score_requests
    WHERE method = 'GET' AND split_part(url, '?', 1) = '/predict'
),
q AS (
    SELECT request_id, received_at, client_id,
           CASE WHEN strpos(url, '?') > 0 THEN substr(url, strpos(url, '?') + 1) ELSE '' END AS query
    FROM calls WHERE rn = 1
),
pairs AS (
    SELECT request_id, received_at, client_id,
           list_transform(string_split(query, '&'),
                          lambda p: {'name': url_decode(replace(split_part(p, '=', 1), '+', ' ')),
                                     'value': CASE WHEN strpos(p, '=') > 0
                                                   THEN url_decode(replace(substr(p, strpos(p, '=') + 1), '+', ' '))
                                                   ELSE '' END}) AS kv
    FROM q
),
raw AS (
    SELECT request_id, received_at, client_id,
           list_filter(kv, lambda x: x.name = 'vol_moving_avg')[1].value AS raw_vol,
           list_filter(kv, lambda x: x.name = 'adj_close_rolling_med')[1].value AS raw_med
    FROM pairs
),
num AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(raw_vol, chr(32) || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(raw_vol, chr(32) || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)) AS DOUBLE) END AS v,
           CASE WHEN regexp_full_match(trim(raw_med, chr(32) || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(raw_med, chr(32) || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)) AS DOUBLE) END AS m
    FROM raw
),
e AS (
    SELECT *,
           CASE WHEN raw_vol IS NULL OR raw_med IS NULL THEN 'missing'
                WHEN v IS NULL OR m IS NULL OR NOT isfinite(v) OR NOT isfinite(m) THEN 'invalid' END AS error
    FROM num
)
SELECT request_id, received_at, client_id,
       CASE WHEN error IS NULL THEN v END AS vol_moving_avg,
       CASE WHEN error IS NULL THEN m END AS adj_close_rolling_med,
       error
FROM e
