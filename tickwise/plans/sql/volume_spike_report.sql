-- Bars whose finite Volume is at least 3 times their positive 30-row trailing mean volume.
SELECT source_file, line_no, symbol, "Date", "Volume", vol_moving_avg, "Volume" / vol_moving_avg AS volume_ratio
FROM ({{stats}})
WHERE isfinite("Volume") AND vol_moving_avg > 0 AND "Volume" / vol_moving_avg >= 3
