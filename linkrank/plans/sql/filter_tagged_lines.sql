SELECT line_id, regexp_extract(l, '^(REVISION|MAIN)(\s|$)', 1) AS tag, l AS line
FROM (SELECT line_id, regexp_replace(line, '\r$', '') AS l FROM dump_lines)
WHERE regexp_extract(l, '^(REVISION|MAIN)(\s|$)', 1) <> ''
