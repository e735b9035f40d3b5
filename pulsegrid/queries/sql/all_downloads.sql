-- The rows of the earlier and the new downloads with finite measures, marked by origin.
WITH stacked AS (
    SELECT *, false AS is_new FROM readings
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM new_readings
), readings AS (FROM stacked)
SELECT participant_id, data_type, unix_timestamp_ms, timezone, iso_date, device_type,
    steps, total_steps, beats_per_minute, stress_level, bbi, zero_crossing_count,
    participant_folder, batch_folder, source_file, source_path, source_line,
    if(isfinite(spo2), spo2, NULL) AS spo2,
    if(isfinite(breaths_per_minute), breaths_per_minute, NULL) AS breaths_per_minute, is_new
FROM {finite_readings}
