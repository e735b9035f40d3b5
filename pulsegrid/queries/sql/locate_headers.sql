SELECT source_path, header_line, lines[header_line] AS header,
    coalesce(len([1 FOR line IN lines[header_line + 1:] IF regexp_matches(line, '[^ \t]')]), 0)
        AS n_data_lines
FROM {export_lines}
