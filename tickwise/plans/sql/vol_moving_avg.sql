-- The 30-row trailing mean of Volume for every bar.
SELECT source_file, line_no, vol_moving_avg FROM ({{stats}})
