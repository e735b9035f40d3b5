WITH totals AS (
    SELECT table_name, count(data_type) AS n_rows, count(unix_timestamp_ms) AS n_timed,
        count(zone) AS n_zoned
    FROM (VALUES ('readings', false), ('new_readings', true)) t(table_name, is_new)
    LEFT JOIN {all_downloads} USING (is_new)
    LEFT JOIN {iana_zones} ON zone = regexp_replace(timezone, '^\s+|\s+$', '', 'g')
    GROUP BY ALL
), checks AS (
    SELECT table_name,
        unnest(['has_rows', 'has_time_column', 'has_readable_time', 'has_valid_zone'])
            AS check_name,
        unnest([n_rows, 1, n_timed, n_zoned]) AS n_found, n_rows
    FROM totals
)
SELECT *, n_found > 0 AS passed, check_name <> 'has_valid_zone' AS fatal FROM checks
