SELECT *, epoch_ms(unix_timestamp_ms) AS ts, ts::DATE AS date, hour(ts) AS hour
FROM {merge_new_download}
