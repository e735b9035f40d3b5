WITH diffs AS (
    SELECT *, bbi - lag(bbi) OVER (
        PARTITION BY participant_id, monitoring_date, period_id ORDER BY unix_timestamp_ms
    ) AS diff
    FROM {label_observations}
    WHERE data_type = 'wearable-device-bbi' AND bbi BETWEEN 300 AND 2000 AND state <> 'nonwear'
)
SELECT participant_id, monitoring_date, state, count(*) AS n_bbi, avg(bbi) AS bbi_mean,
    stddev(bbi) AS sdrr, count(diff) AS n_diff, sqrt(avg(diff * diff)) AS rmssd,
    avg((abs(diff) > 50)::INT) AS prr50
FROM diffs
GROUP BY ALL
