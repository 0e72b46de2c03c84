SELECT source_file, CAST(count(*) AS BIGINT) AS n_lines FROM dump_lines GROUP BY source_file
UNION ALL SELECT NULL, CAST(count(*) AS BIGINT) FROM dump_lines
