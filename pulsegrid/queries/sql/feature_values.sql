-- The main daily features that are present, one row per dated day and feature.
SELECT *
FROM (
    SELECT participant_id, date, hr_mean_24hr, hrv_rmssd_24hr, steps_sumsteps_24hr, stress_mean_24hr
    FROM {daily_all}
    WHERE date IS NOT NULL
) UNPIVOT (value FOR feature IN (COLUMNS('_24hr')))
