WITH features AS {feature_values},
names AS (
    SELECT unnest(['hr_mean_24hr', 'hrv_rmssd_24hr', 'steps_sumsteps_24hr', 'stress_mean_24hr'])
        AS name
), days AS (
    SELECT participant_id, a.feature AS feature_a, b.feature AS feature_b,
        a.value AS x, b.value AS y,
        round(a.value - avg(a.value) OVER own, 11) AS own_x,
        round(b.value - avg(b.value) OVER own, 11) AS own_y
    FROM features a
    JOIN features b USING (participant_id, date)
    WINDOW own AS (PARTITION BY participant_id, a.feature, b.feature)
)
SELECT feature_a, feature_b, count(x) AS n_days, count(DISTINCT participant_id) AS n_participants,
    nullif(corr(x, y), 'NaN') AS pooled_r, nullif(corr(own_x, own_y), 'NaN') AS within_r
FROM (SELECT a.name AS feature_a, b.name AS feature_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN days USING (feature_a, feature_b)
GROUP BY ALL
