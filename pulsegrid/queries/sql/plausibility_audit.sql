SELECT participant_id, data_type, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above,
    count(*) FILTER (value BETWEEN low AND high) AS n_kept, 100 * n_kept / n_rows AS pct_kept
FROM {limited_values}
GROUP BY participant_id, data_type
