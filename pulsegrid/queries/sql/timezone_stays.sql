WITH points AS (
    SELECT participant_id, ts_utc, min(timezone_used) AS zone
    FROM {clean_observations}
    WHERE timezone_used <> 'UTC_fallback' AND ts_utc IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT *,
        zone IS DISTINCT FROM lag(zone) OVER (PARTITION BY participant_id ORDER BY ts_utc) AS moved
    FROM points
), stays AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY participant_id ORDER BY ts_utc)::BIGINT AS stay_id
    FROM moves
)
SELECT participant_id, stay_id, zone AS timezone_used, min(ts_utc) AS first_ts,
    max(ts_utc) AS last_ts, count(*) AS n_points
FROM stays
GROUP BY ALL
