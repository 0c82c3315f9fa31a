-- Training rows with bucket = first 8 hex digits of md5('42|symbol|yyyy-MM-dd') mod 100;
-- buckets 80 and above are the test side.
WITH t AS ({{training_rows}}),
b AS (
    SELECT *,
           CAST(CAST('0x' || substr(md5('42|' || symbol || '|' || strftime(CAST(ts AS DATE), '%Y-%m-%d')), 1, 8)
                     AS BIGINT) % 100 AS INTEGER) AS bucket
    FROM t
)
SELECT *, CASE WHEN bucket >= 80 THEN 'test' ELSE 'train' END AS split FROM b
