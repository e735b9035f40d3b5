WITH days AS (SELECT COLUMNS(* EXCLUDE (participant_id, date))::DOUBLE FROM {daily_all}),
features AS (FROM days UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))),
described AS (
    SELECT feature, count(value) AS n_present, min(value) AS min, quantile_cont(value, 0.25) AS q1,
        median(value) AS median, avg(value) AS mean, quantile_cont(value, 0.75) AS q3,
        max(value) AS max
    FROM (SELECT column_name AS feature FROM (DESCRIBE days))
    LEFT JOIN features USING (feature)
    GROUP BY ALL
)
SELECT feature, n_present,
    CASE
        WHEN feature LIKE 'adherence%' THEN (SELECT count(adherence_weartime_24hr) FROM days)
        WHEN regexp_matches(feature, 'hrv|bbi') THEN (SELECT count(n_bbi) FROM days)
        WHEN regexp_matches(feature, 'stress') THEN (SELECT count(n_stress) FROM days)
        WHEN regexp_matches(feature, 'steps|hours') THEN (SELECT count(n_rows_steps) FROM days)
        ELSE (SELECT count(n_hr) FROM days)
    END - n_present AS n_missing,
    min, q1, median, mean, q3, max
FROM described
