-- Sums up a table named scored per period.
SELECT participant_id, period_id, state, min(minute_ts) AS period_start,
    max(minute_ts) + INTERVAL 1 MINUTE AS period_end, count(*)::DOUBLE AS duration_min,
    arg_min(monitoring_date, minute_ts) AS monitoring_date, count(*) AS n_minutes,
    count(*) FILTER (wear) AS wear_minutes, avg(hr) AS hr_mean, stddev(hr) AS hr_sd,
    avg(zc) AS zc_mean, stddev(zc) AS zc_sd, coalesce(sum(steps), 0) AS steps_sum
FROM scored
GROUP BY ALL
