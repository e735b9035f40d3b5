WITH rises AS (
    SELECT *, total_steps - lag(total_steps) OVER (
        PARTITION BY participant_id, date_local, total_steps IS NULL ORDER BY ts_utc
    ) AS rise
    FROM {clean_observations}
    WHERE data_type = 'wearable-device-step' AND ts_utc IS NOT NULL
)
SELECT participant_id, date_local, coalesce(sum(steps), 0) AS steps_sum,
    max(total_steps) AS counter_max, count(rise) AS n_pairs, count(*) FILTER (rise < 0) AS n_resets,
    count(*) FILTER (rise >= 0 AND steps IS DISTINCT FROM rise) AS n_mismatches,
    arg_min(total_steps, ts_utc) + coalesce(sum(if(rise < 0, total_steps, rise)), 0)
        AS counter_steps
FROM rises
GROUP BY ALL
