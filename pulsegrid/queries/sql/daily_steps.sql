WITH hours AS (
    SELECT participant_id, date, hour, coalesce(sum(steps), 0) AS hourly,
        max(total_steps) AS counter, count(*) AS n
    FROM {observations}
    WHERE data_type = 'wearable-device-step'
    GROUP BY ALL
)
SELECT participant_id, date, max(counter) AS steps_totalsteps_24hr,
    sum(hourly) AS steps_sumsteps_24hr, sum(n)::BIGINT AS n_rows_steps,
    min(hourly) AS steps_minhourlysteps_24hr, max(hourly) AS steps_maxhourlysteps_24hr,
    avg(hourly) AS steps_meanhourlysteps_24hr, stddev(hourly) AS steps_sdhourlysteps_24hr,
    100 * count(*) FILTER (hourly > 100) / count(*) AS steps_pcstepsover100_24hr,
    count(*) AS n_hours_with_data
FROM hours
GROUP BY ALL
