WITH gaps AS (
    SELECT *, lead(unix_timestamp_ms) OVER (
        PARTITION BY participant_id ORDER BY unix_timestamp_ms
    ) - unix_timestamp_ms AS gap
    FROM {observations}
    WHERE data_type = 'wearable-device-bbi'
)
SELECT participant_id, date,
    sum(if(bbi IS NULL OR gap IS NULL, 0, least(gap, 300000))) / 60000 AS adherence_weartime_24hr,
    least(adherence_weartime_24hr / 1440 * 100, 100) AS adherence_weartimepc_24hr
FROM gaps
GROUP BY participant_id, date
