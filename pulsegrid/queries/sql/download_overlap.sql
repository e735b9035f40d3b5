WITH versions AS (
    SELECT participant_id, data_type, unix_timestamp_ms, batch_folder, first(
        [steps, total_steps, beats_per_minute, stress_level, bbi, zero_crossing_count]
        ORDER BY source_file, source_line
    ) AS measures
    FROM {finite_readings}
    GROUP BY ALL
)
SELECT a.batch_folder AS batch_a, b.batch_folder AS batch_b, count(*) AS n_shared,
    count(DISTINCT participant_id) AS n_participants,
    count(*) FILTER (a.measures IS DISTINCT FROM b.measures) AS n_differing
FROM versions a
JOIN versions b USING (participant_id, data_type, unix_timestamp_ms)
WHERE a.batch_folder < b.batch_folder
GROUP BY ALL
