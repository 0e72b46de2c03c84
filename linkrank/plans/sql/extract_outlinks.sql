WITH tl AS (SELECT source_file, line_no, l AS line, regexp_extract(l, '^(REVISION|MAIN)(\s|$)', 1) AS tag
  FROM (SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS l FROM dump_lines)),
ra AS (SELECT *, max(CASE WHEN tag = 'REVISION' THEN line_no END)
         OVER (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec FROM tl),
hdr AS (SELECT source_file, line_no, line AS header FROM ra WHERE tag = 'REVISION'),
mn AS (SELECT source_file, rec, arg_min(line, line_no) AS main, count(*) AS n_main FROM ra
       WHERE tag = 'MAIN' AND rec IS NOT NULL GROUP BY source_file, rec),
records AS (SELECT h.source_file, h.line_no, h.header, m.main, coalesce(m.n_main, 0) AS n_main
            FROM hdr h LEFT JOIN mn m ON m.source_file = h.source_file AND m.rec = h.line_no)
SELECT source_file, line_no,
       list_filter(regexp_split_to_array(main, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')[2:] AS links
FROM records WHERE main IS NOT NULL
