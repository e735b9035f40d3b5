-- The first copy of each reading, with its UTC time, date and hour.
SELECT *, epoch_ms(unix_timestamp_ms) AS ts, ts::DATE AS date, hour(ts) AS hour
FROM {finite_readings}
QUALIFY row_number() OVER (
    PARTITION BY participant_id, data_type, unix_timestamp_ms
    ORDER BY batch_folder, source_file, source_line
) = 1
