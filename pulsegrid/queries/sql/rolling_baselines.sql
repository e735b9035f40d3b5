WITH features AS {feature_values}
SELECT d.participant_id, d.date, d.feature, d.value, count(b.value) AS n_baseline,
    avg(b.value) AS baseline_mean, stddev(b.value) AS baseline_sd,
    if(baseline_sd >= 1e-9, (d.value - baseline_mean) / baseline_sd, NULL) AS z_score
FROM features d
LEFT JOIN features b ON b.participant_id = d.participant_id AND b.feature = d.feature
    AND b.date BETWEEN d.date - 14 AND d.date - 1
GROUP BY d.participant_id, d.date, d.feature, d.value
