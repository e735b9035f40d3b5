WITH signals AS {minute_signals},
active AS (
    SELECT *, minute_ts - lag(minute_ts) OVER (PARTITION BY participant_id ORDER BY minute_ts)
        > INTERVAL 3 MINUTE AS apart
    FROM signals
    WHERE steps >= 60
), numbered AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY participant_id ORDER BY minute_ts) AS bout
    FROM active
), bouts AS (
    SELECT participant_id, bout, min(minute_ts) AS bout_start,
        max(minute_ts) + INTERVAL 1 MINUTE AS bout_end, count(*) AS active_minutes
    FROM numbered
    GROUP BY ALL
)
SELECT participant_id, bout_start, bout_end, count(*) AS duration_min, active_minutes,
    sum(steps) AS steps_sum, avg(hr) AS hr_mean
FROM bouts
JOIN signals USING (participant_id)
WHERE minute_ts >= bout_start AND minute_ts < bout_end
GROUP BY ALL
HAVING count(*) >= 10
