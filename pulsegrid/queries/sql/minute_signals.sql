WITH observed AS (
    SELECT participant_id, date_trunc('minute', ts) AS minute_ts,
        bool_or(bbi > 0 OR beats_per_minute > 30) AS pulse, avg(zero_crossing_count) AS zc,
        avg(beats_per_minute) FILTER (beats_per_minute > 30) AS hr, sum(steps) AS steps
    FROM {observations}
    WHERE ts IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT participant_id,
        unnest(generate_series(min(minute_ts), max(minute_ts), INTERVAL 1 MINUTE)) AS minute_ts
    FROM observed
    GROUP BY participant_id
)
SELECT participant_id, minute_ts, coalesce(pulse, false) AS wear_raw,
    avg(coalesce(pulse, false)::INT) OVER (
        PARTITION BY participant_id ORDER BY minute_ts ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
    ) >= 0.5 AS wear,
    zc, hr, steps,
    (minute_ts + INTERVAL 4 HOUR)::DATE AS monitoring_date,
    hour(minute_ts) >= 20 OR hour(minute_ts) < 12 AS in_night
FROM grid
LEFT JOIN observed USING (participant_id, minute_ts)
