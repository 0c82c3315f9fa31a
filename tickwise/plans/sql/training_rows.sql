-- Stats rows with both features, Date and Volume present and not NaN, as (features, label).
SELECT source_file, line_no, symbol, CAST("Date" AS TIMESTAMPTZ) AS ts,
       [vol_moving_avg, adj_close_rolling_med] AS features, "Volume" AS label
FROM ({{stats}})
WHERE "Date" IS NOT NULL
  AND vol_moving_avg IS NOT NULL AND NOT isnan(vol_moving_avg)
  AND adj_close_rolling_med IS NOT NULL AND NOT isnan(adj_close_rolling_med)
  AND "Volume" IS NOT NULL AND NOT isnan("Volume")
