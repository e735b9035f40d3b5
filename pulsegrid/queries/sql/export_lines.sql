-- The lines of each sensor file, and the number of its header line.
SELECT source_path, strlen(file_text) AS n_bytes,
    regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\r|\n') AS lines,
    list_position(
        [line ^@ 'timezone,unixTimestampInMs,isoDate,deviceType' FOR line IN lines[:200]], true
    )::BIGINT AS header_line
FROM export_files
WHERE regexp_full_match(source_path, '([^./][^/]*/){2}wearable-[^/]*/[^./][^/]*\.[cC][sS][vV]')
