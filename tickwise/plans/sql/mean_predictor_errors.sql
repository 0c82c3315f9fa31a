-- Errors on the test side of always predicting the mean train label.
WITH h AS ({{hash_split}})
SELECT (SELECT avg(label) FROM h WHERE split = 'train') AS mean_label,
       avg(abs((SELECT avg(label) FROM h WHERE split = 'train') - label)) AS mae,
       avg(power((SELECT avg(label) FROM h WHERE split = 'train') - label, 2)) AS mse
FROM h
WHERE split = 'test'
