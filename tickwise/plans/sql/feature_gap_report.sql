-- Per series: bars, warm-up rows (the first 29), NULL features, non-finite inputs, complete rows.
SELECT source_file,
       count(*) AS bars,
       least(count(*), 29) AS warmup_rows,
       count(*) FILTER (WHERE vol_moving_avg IS NULL) AS vol_null_rows,
       count(*) FILTER (WHERE adj_close_rolling_med IS NULL) AS med_null_rows,
       count(*) FILTER (WHERE NOT coalesce(isfinite("Volume"), false)) AS bad_volume_inputs,
       count(*) FILTER (WHERE NOT coalesce(isfinite("Adj_Close"), false)) AS bad_adj_inputs,
       count(*) FILTER (WHERE vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL) AS complete_rows
FROM ({{stats}})
GROUP BY source_file
