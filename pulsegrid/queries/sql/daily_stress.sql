SELECT participant_id, date, count(*) AS n_stress, avg(stress_level) AS stress_mean_24hr,
    min(stress_level) AS stress_min_24hr, max(stress_level) AS stress_max_24hr,
    stddev(stress_level) AS stress_sd_24hr,
    100 * count(*) FILTER (stress_level BETWEEN 1 AND 25) / count(*) AS stress_rest_24hr,
    100 * count(*) FILTER (stress_level BETWEEN 26 AND 50) / count(*) AS stress_low_24hr,
    100 * count(*) FILTER (stress_level BETWEEN 51 AND 75) / count(*) AS stress_medium_24hr,
    100 * count(*) FILTER (stress_level BETWEEN 76 AND 100) / count(*) AS stress_high_24hr
FROM {observations}
WHERE data_type = 'wearable-device-stress' AND stress_level BETWEEN 1 AND 100
GROUP BY ALL
