SELECT line_id, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS tokens
FROM dump_lines
