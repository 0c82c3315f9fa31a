-- Both trailing features for a 30-row frame, named for a general frame length.
SELECT source_file, line_no, CAST(30 AS INTEGER) AS window_n,
       vol_moving_avg AS vol_avg_n, adj_close_rolling_med AS adj_close_med_n
FROM ({{stats}})
