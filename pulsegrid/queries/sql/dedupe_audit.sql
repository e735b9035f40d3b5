SELECT participant_id, data_type, count(*) AS rows_before,
    count(DISTINCT [unix_timestamp_ms]) AS rows_after, rows_before - rows_after AS rows_removed,
    count(DISTINCT batch_folder) AS n_downloads
FROM readings
GROUP BY participant_id, data_type
