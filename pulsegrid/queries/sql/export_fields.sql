-- The unquoted and trimmed fields of each header and data line, beside the header's names.
WITH numbered AS (
    SELECT source_path, header_line, unnest(lines) AS line,
        generate_subscripts(lines, 1) AS source_line
    FROM {export_lines}
), split AS (
    SELECT *, [
        trim(
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ' ' || chr(9)
        ) FOR field IN [
            trim(raw, ' ' || chr(9))
            FOR raw IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,])*),', 1)
        ]
    ] AS fields
    FROM numbered
    WHERE source_line >= header_line AND regexp_matches(line, '[^ \t]')
)
SELECT source_path, split_part(source_path, '/', 3) AS data_type, source_line,
    source_line = header_line AS is_header, fields,
    first(fields) OVER (PARTITION BY source_path ORDER BY source_line) AS names
FROM split
