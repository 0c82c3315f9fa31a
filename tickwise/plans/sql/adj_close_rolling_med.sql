-- The exact 30-row trailing median of Adj Close for every bar.
SELECT source_file, line_no, adj_close_rolling_med FROM ({{stats}})
