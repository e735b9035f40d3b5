-- The minute signals on the wall clock, together with their scoring and period.
WITH zones AS (
    SELECT participant_id, ts_utc, min(timezone_used) AS zone
    FROM {clean_observations}
    WHERE timezone_used <> 'UTC_fallback' AND ts_utc IS NOT NULL
    GROUP BY ALL
), clocks AS (
    SELECT m.*, zone, timezone(coalesce(zone, 'UTC'), timezone('UTC', minute_ts)) AS wall
    FROM {minute_signals} m
    ASOF LEFT JOIN zones z
        ON m.participant_id = z.participant_id AND minute_ts + INTERVAL 1 MINUTE > ts_utc
), signals AS (
    SELECT * REPLACE (
        (wall + INTERVAL 4 HOUR)::DATE AS monitoring_date,
        hour(wall) >= 20 OR hour(wall) < 12 AS in_night
    ), 50 AS max_zc, 70 AS max_hr, 20 AS min_run
    FROM clocks
), scored AS (
    SELECT *, state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY participant_id ORDER BY minute_ts) AS state_change
    FROM {sleep_scoring}
)
SELECT *, sum(state_change::INT) OVER (
    PARTITION BY participant_id ORDER BY minute_ts
)::BIGINT AS period_id
FROM scored
