SELECT regexp_replace(data_type, '[^A-Za-z0-9]+', '_', 'g') AS slug, count(*) AS n_rows,
    count(DISTINCT data_type) AS n_data_types, count(DISTINCT participant_id) AS n_participants,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM {observations}
GROUP BY ALL
