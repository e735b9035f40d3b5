WITH fetched AS (
    SELECT batch_folder, epoch_us(downloaded_at) AS due,
        lag(epoch_us(downloaded_at)) OVER (ORDER BY downloaded_at, batch_folder) AS previous
    FROM downloads
), arrivals AS (
    SELECT participant_id, data_type, unix_timestamp_ms * 1000 AS recorded,
        first(batch_folder ORDER BY due, batch_folder) AS batch_folder
    FROM readings
    JOIN fetched USING (batch_folder)
    GROUP BY ALL
)
SELECT batch_folder, make_timestamp(due) AS downloaded_at, count(recorded) AS n_arrived,
    count(*) FILTER (recorded < previous) AS n_late,
    median((due - recorded) / 3600e6) AS median_lag_hours,
    max((due - recorded) / 3600e6) AS max_lag_hours
FROM fetched
LEFT JOIN arrivals USING (batch_folder)
GROUP BY ALL
