WITH days AS (
    SELECT *, adherence_weartimepc_24hr >= 70 AS is_valid FROM {daily_all} WHERE date IS NOT NULL
), islands AS (
    SELECT participant_id,
        date - row_number() OVER (PARTITION BY participant_id ORDER BY date)::INT AS island
    FROM days
    WHERE is_valid
), streaks AS (
    SELECT participant_id, max(length) AS longest
    FROM (SELECT participant_id, island, count(*) AS length FROM islands GROUP BY ALL)
    GROUP BY ALL
)
SELECT participant_id, count(*) AS n_days, count(*) FILTER (is_valid) AS n_valid_days,
    coalesce(longest, 0) AS longest_valid_streak,
    avg(steps_sumsteps_24hr) FILTER (is_valid) AS steps_mean,
    avg(hr_mean_24hr) FILTER (is_valid) AS hr_mean,
    avg(hrv_rmssd_24hr) FILTER (is_valid) AS rmssd_mean,
    avg(stress_mean_24hr) FILTER (is_valid) AS stress_mean
FROM days
LEFT JOIN streaks USING (participant_id)
GROUP BY ALL
