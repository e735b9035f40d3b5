SELECT participant_id, date, count(*) AS n_rows_bbi, count(bbi) AS n_nonmissing_bbi,
    avg(bbi) AS mean_bbi_24hr, stddev(bbi) AS sd_bbi_24hr
FROM {observations}
WHERE data_type = 'wearable-device-enhanced-bbi'
GROUP BY ALL
