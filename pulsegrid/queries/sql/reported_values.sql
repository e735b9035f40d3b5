-- The reported variables of the simple daily table, one row per day and variable.
SELECT participant_id,
    unnest(['steps_sum_24hr', 'hr_mean_24hr', 'stress_mean_24hr', 'n_nonmissing_bbi']) AS variable,
    unnest(['median_steps', 'median_hr', 'median_stress', 'median_bbi_rows']) AS metric,
    unnest([steps_sum_24hr, hr_mean_24hr, stress_mean_24hr, n_nonmissing_bbi]) AS value
FROM {daily_all_simple}
