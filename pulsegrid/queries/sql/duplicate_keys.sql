SELECT participant_id, data_type, unix_timestamp_ms, count(*) AS n_rows,
    count(DISTINCT batch_folder) AS n_downloads,
    count(DISTINCT [steps, total_steps, beats_per_minute, stress_level, bbi, zero_crossing_count])
        AS n_versions,
    min(batch_folder) AS kept_batch
FROM {finite_readings}
GROUP BY ALL
HAVING count(*) > 1
