SELECT data_type, column_name, count(*) AS n_fields, count(*) - count(field) AS n_missing,
    count(number) AS n_parsed, count(field) - count(number) AS n_unparsable,
    count(DISTINCT source_path) FILTER (field IS NOT NULL AND number IS NULL) AS n_files_affected
FROM {export_values}
WHERE column_name IN (
    'unixTimestampInMs', 'steps', 'totalSteps', 'beatsPerMinute', 'stressLevel', 'bbi',
    'zeroCrossingCount'
)
GROUP BY ALL
