-- The first field under each header name of each data line, as text and as a number.
WITH named AS (
    SELECT *, unnest(list_distinct(names)) AS column_name FROM {export_fields} WHERE NOT is_header
)
SELECT source_path, data_type, source_line, column_name,
    nullif(nullif(fields[list_position(names, column_name)], ''), 'NA') AS field,
    CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE)
    END AS number
FROM named
