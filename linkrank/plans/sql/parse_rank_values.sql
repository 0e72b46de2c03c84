WITH st AS (SELECT line_id, line, strpos(line, chr(9)) > 0 AS has_tab,
        CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) END AS t,
        list_filter(regexp_split_to_array(CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END,
                                          '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS toks
   FROM rank_state_lines),
sv AS (SELECT *, CASE WHEN regexp_full_match(toks[-1], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       AND isfinite(TRY_CAST(toks[-1] AS DOUBLE)) THEN TRY_CAST(toks[-1] AS DOUBLE) END AS r
       FROM st)
SELECT line_id, r AS rank FROM sv WHERE has_tab AND r IS NOT NULL
