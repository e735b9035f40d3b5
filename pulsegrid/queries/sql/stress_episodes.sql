WITH kept AS {observations},
samples AS (
    SELECT *, lag(stress_level) OVER w < 76 OR ts - lag(ts) OVER w > INTERVAL 15 MINUTE AS apart
    FROM kept
    WHERE data_type = 'wearable-device-stress' AND stress_level BETWEEN 1 AND 100 AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY participant_id ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY participant_id ORDER BY ts) AS episode
    FROM samples
    WHERE stress_level >= 76
), episodes AS (
    SELECT participant_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS n_samples,
        avg(stress_level) AS stress_mean, max(stress_level) AS stress_max
    FROM numbered
    GROUP BY participant_id, episode
), rates AS (
    FROM kept WHERE data_type = 'wearable-device-heart-rate' AND beats_per_minute BETWEEN 20 AND 250
)
SELECT e.*, count(beats_per_minute) AS n_hr, avg(beats_per_minute) AS hr_mean
FROM episodes e
LEFT JOIN rates r
    ON r.participant_id = e.participant_id AND r.ts BETWEEN episode_start AND episode_end
GROUP BY ALL
