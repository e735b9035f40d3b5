SELECT participant_id, data_type, unix_timestamp_ms, timezone,
    steps, total_steps, beats_per_minute, stress_level, bbi, zero_crossing_count,
    spo2, breaths_per_minute, batch_folder, source_file, source_line,
    CASE
        WHEN bool_and(is_new) OVER copies THEN 'inserted'
        WHEN is_new THEN 'replaced'
        WHEN bool_or(is_new) OVER copies THEN 'kept'
        ELSE 'untouched'
    END AS outcome
FROM {all_downloads}
WINDOW copies AS (PARTITION BY participant_id, data_type, unix_timestamp_ms)
QUALIFY row_number() OVER (copies ORDER BY batch_folder, source_file, source_line, is_new) = 1
