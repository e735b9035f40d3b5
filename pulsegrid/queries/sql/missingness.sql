SELECT variable, count(value) AS n_nonmissing, count(metric) - count(value) AS n_missing,
    100 * n_missing / nullif(count(metric), 0) AS pct_missing
FROM unnest(['steps_sum_24hr', 'hr_mean_24hr', 'stress_mean_24hr', 'n_nonmissing_bbi']) v(variable)
LEFT JOIN {reported_values} USING (variable)
GROUP BY variable
