WITH personal AS (
    SELECT participant_id, hour_local, if(data_type LIKE '%stress', 'stress', 'hr') AS measure,
        count(*) AS n, avg(if(data_type LIKE '%stress', stress_level, beats_per_minute)) AS mean
    FROM {clean_observations}
    WHERE ts_utc IS NOT NULL AND (
        data_type = 'wearable-device-heart-rate' AND beats_per_minute BETWEEN 20 AND 250
        OR data_type = 'wearable-device-stress' AND stress_level BETWEEN 1 AND 100
    )
    GROUP BY ALL
)
SELECT measure, hour_local, sum(n)::BIGINT AS n_readings, count(*) AS n_participants,
    avg(mean) AS cohort_mean, median(mean) AS cohort_median, stddev(mean) AS cohort_sd
FROM personal
GROUP BY ALL
