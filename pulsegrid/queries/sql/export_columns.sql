WITH used AS (
    SELECT data_type, unnest(list_distinct(names)) AS column_name
    FROM {export_fields}
    WHERE is_header
), bases AS (
    SELECT DISTINCT column_name, regexp_replace(column_name, '[^\p{L}\p{Nd}_]', '_', 'g') AS legal,
        if(regexp_matches(legal, '^\p{L}'), legal, 'X' || legal) AS base
    FROM used
    WHERE column_name <> ''
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY lower(base) ORDER BY column_name) AS turn,
        list(lower(base)) OVER () AS taken
    FROM bases
)
SELECT data_type, column_name,
    list_prepend(base, [
        base || '_' || n FOR n IN range(2, len(taken) + 2)
        IF NOT list_contains(taken, lower(base) || '_' || n)
    ])[turn] AS clean_name,
    count(*) AS n_files
FROM used
JOIN turns USING (column_name)
GROUP BY ALL
