SELECT participant_id, data_type, unix_timestamp_ms, nullif(trimmed, '') AS timezone,
    steps, total_steps, beats_per_minute, stress_level, bbi, zero_crossing_count,
    batch_folder, source_file, source_line,
    ts AS ts_utc, date AS date_utc, hour::INT AS hour_utc,
    timezone(coalesce(zone, 'UTC'), timezone('UTC', ts)) AS ts_local,
    ts_local::DATE AS date_local,
    hour(ts_local)::INT AS hour_local,
    coalesce(zone, 'UTC_fallback') AS timezone_used
FROM (SELECT *, regexp_replace(timezone, '^\s+|\s+$', '', 'g') AS trimmed FROM {observations})
LEFT JOIN {iana_zones} ON zone = trimmed
