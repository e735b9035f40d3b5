SELECT participant_id, date, avg(beats_per_minute) AS hr_mean_24hr,
    min(beats_per_minute) AS hr_min_24hr, max(beats_per_minute) AS hr_max_24hr,
    count(*) AS n_rows_hr
FROM {observations}
WHERE data_type = 'wearable-device-heart-rate' AND beats_per_minute IS NOT NULL
GROUP BY ALL
