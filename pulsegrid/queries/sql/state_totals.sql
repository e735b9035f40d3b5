-- Sums up a table named scored per monitoring date and worn state.
SELECT participant_id, monitoring_date, state, count(*) AS total_minutes,
    count(*) FILTER (wear) AS wear_minutes, avg(hr) AS hr_mean, stddev(hr) AS hr_sd,
    avg(zc) AS zc_mean, stddev(zc) AS zc_sd, coalesce(sum(steps), 0) AS steps_sum
FROM scored
WHERE state <> 'nonwear'
GROUP BY ALL
