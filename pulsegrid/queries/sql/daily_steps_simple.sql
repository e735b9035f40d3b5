SELECT participant_id, date, coalesce(sum(steps), 0) AS steps_sum_24hr,
    max(total_steps) AS steps_max_total_24hr, count(*) AS n_rows_step
FROM {observations}
WHERE data_type = 'wearable-device-step'
GROUP BY ALL
