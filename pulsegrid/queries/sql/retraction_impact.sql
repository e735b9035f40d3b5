WITH copies AS (
    SELECT *, [steps, total_steps, beats_per_minute, stress_level, bbi, zero_crossing_count] AS own
    FROM {all_downloads}
    QUALIFY row_number() OVER (
        PARTITION BY participant_id, data_type, unix_timestamp_ms, batch_folder
        ORDER BY source_file, source_line, is_new
    ) = 1
), held AS (
    SELECT *, lead(own) OVER in_load_order AS heir
    FROM copies
    WINDOW in_load_order AS (
        PARTITION BY participant_id, data_type, unix_timestamp_ms ORDER BY batch_folder
    )
    QUALIFY row_number() OVER in_load_order = 1
)
SELECT batch_folder, count(*) AS n_held, count(*) - count(heir) AS n_deleted,
    count(heir) AS n_restored, count(heir) FILTER (heir IS DISTINCT FROM own) AS n_altered,
    count(DISTINCT participant_id) AS n_participants
FROM held
GROUP BY batch_folder
