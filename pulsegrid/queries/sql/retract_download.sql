WITH faulty AS (SELECT min(batch_folder) AS name FROM readings),
others AS (FROM readings WHERE batch_folder <> (FROM faulty)),
remaining AS (WITH readings AS (FROM others) FROM {clean_observations})
SELECT s.participant_id, s.data_type, s.unix_timestamp_ms, r.timezone,
    r.steps, r.total_steps, r.beats_per_minute, r.stress_level, r.bbi, r.zero_crossing_count,
    r.batch_folder, r.source_file, r.source_line,
    CASE
        WHEN s.batch_folder <> (FROM faulty) THEN 'untouched'
        WHEN r.batch_folder IS NULL THEN 'deleted'
        ELSE 'restored'
    END AS outcome
FROM {observations} s
LEFT JOIN remaining r
    ON r.participant_id = s.participant_id AND r.data_type = s.data_type
    AND r.unix_timestamp_ms IS NOT DISTINCT FROM s.unix_timestamp_ms
