SELECT participant_id, unix_timestamp_ms, bbi IS NOT NULL AS worn,
    (lead(unix_timestamp_ms) OVER w - unix_timestamp_ms) / 60000 AS gap_min,
    if(worn AND gap_min IS NOT NULL, least(gap_min, 5), 0) AS wear_min
FROM {observations}
WHERE data_type = 'wearable-device-bbi'
WINDOW w AS (PARTITION BY participant_id ORDER BY unix_timestamp_ms)
