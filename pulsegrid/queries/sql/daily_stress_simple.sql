SELECT participant_id, date, avg(stress_level) AS stress_mean_24hr,
    max(stress_level) AS stress_max_24hr, count(*) AS n_rows_stress
FROM {observations}
WHERE data_type = 'wearable-device-stress' AND stress_level IS NOT NULL
GROUP BY ALL
