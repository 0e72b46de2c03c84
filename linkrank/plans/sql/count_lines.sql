SELECT 'corpus_lines' AS source, CAST(count(*) AS BIGINT) AS n_lines FROM corpus_lines
UNION ALL SELECT 'dump_lines', CAST(count(*) AS BIGINT) FROM dump_lines
