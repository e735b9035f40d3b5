WITH beats AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start
    FROM {plausible_beats}
    WHERE ts IS NOT NULL
), diffs AS (
    SELECT *, if(
        unix_timestamp_ms - lag(unix_timestamp_ms) OVER w <= 2000, bbi - lag(bbi) OVER w, NULL
    ) AS diff
    FROM beats
    WINDOW w AS (PARTITION BY participant_id, window_start ORDER BY ts)
)
SELECT participant_id, window_start, count(*) AS n_bbi, avg(bbi) AS bbi_mean, stddev(bbi) AS sdrr,
    count(diff) AS n_diff, sqrt(avg(diff * diff)) AS rmssd, avg((abs(diff) > 50)::INT) AS prr50
FROM diffs
GROUP BY ALL
HAVING count(*) >= 2
