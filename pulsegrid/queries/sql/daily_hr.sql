SELECT participant_id, date, count(*) AS n_hr, avg(beats_per_minute) AS hr_mean_24hr,
    min(beats_per_minute) AS hr_min_24hr, max(beats_per_minute) AS hr_max_24hr,
    stddev(beats_per_minute) AS hr_sd_24hr
FROM {observations}
WHERE data_type = 'wearable-device-heart-rate' AND beats_per_minute BETWEEN 20 AND 250
GROUP BY ALL
