-- Stats rows dated in 2020, features computed over the full history.
SELECT source_file, line_no, "Date", "Volume", "Adj_Close", vol_moving_avg, adj_close_rolling_med
FROM ({{stats}})
WHERE "Date" BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
