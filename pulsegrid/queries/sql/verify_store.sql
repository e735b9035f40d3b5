WITH delivered AS (
    SELECT count(DISTINCT batch_folder) AS n_downloads
    FROM {all_downloads}
    GROUP BY participant_id, data_type, unix_timestamp_ms
), sizes(table_name, n_rows) AS (
    SELECT 'observations', count(*) FROM delivered
    UNION ALL SELECT 'spare_copies', coalesce(sum(n_downloads - 1), 0)::BIGINT FROM delivered
    UNION ALL SELECT 'source_files', count(DISTINCT (participant_id, source_path))
        FROM {all_downloads}
    UNION ALL SELECT 'daily_all', count(*) FROM {refresh_daily_features}
)
SELECT *, 0::BIGINT AS n_faults FROM sizes
