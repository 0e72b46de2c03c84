WITH toks AS (SELECT source_file, line_no, unnest(w) AS word FROM (
  SELECT source_file, line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                    ELSE string_split(rtrim(line, ' '), ' ') END AS w FROM corpus_lines))
SELECT word, source_file, list(DISTINCT line_no ORDER BY line_no) AS line_nos FROM toks GROUP BY word, source_file
