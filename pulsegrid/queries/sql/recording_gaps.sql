SELECT participant_id, data_type, lag(ts) OVER w AS gap_start, ts AS gap_end,
    (unix_timestamp_ms - lag(unix_timestamp_ms) OVER w) / 60000 AS gap_minutes
FROM {observations}
WINDOW w AS (PARTITION BY participant_id, data_type ORDER BY ts)
QUALIFY gap_minutes > 60
