WITH st AS (SELECT line_id, line, strpos(line, chr(9)) > 0 AS has_tab,
        CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) END AS t,
        list_filter(regexp_split_to_array(CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END,
                                          '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS toks
   FROM rank_state_lines),
sv AS (SELECT *, CASE WHEN regexp_full_match(toks[-1], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       AND isfinite(TRY_CAST(toks[-1] AS DOUBLE)) THEN TRY_CAST(toks[-1] AS DOUBLE) END AS r
       FROM st),
best AS (SELECT t AS title, arg_max(toks[1:len(toks) - 1], line_id) AS links, arg_max(r, line_id) AS rank
         FROM sv WHERE has_tab AND r IS NOT NULL GROUP BY t),
s0 AS (SELECT title, links, rank FROM best),
sh1 AS (SELECT unnest(links) AS title, rank / len(links) AS share FROM s0 WHERE len(links) > 0),
in1 AS (SELECT title, sum(share) AS inflow FROM sh1 GROUP BY title),
s1 AS (SELECT coalesce(a.title, b.title) AS title, coalesce(a.links, []) AS links,
               0.15 + 0.85 * coalesce(b.inflow, 0.0) AS rank
        FROM s0 a FULL JOIN in1 b ON a.title = b.title),
sh2 AS (SELECT unnest(links) AS title, rank / len(links) AS share FROM s1 WHERE len(links) > 0),
in2 AS (SELECT title, sum(share) AS inflow FROM sh2 GROUP BY title),
s2 AS (SELECT coalesce(a.title, b.title) AS title, coalesce(a.links, []) AS links,
               0.15 + 0.85 * coalesce(b.inflow, 0.0) AS rank
        FROM s1 a FULL JOIN in2 b ON a.title = b.title),
sh3 AS (SELECT unnest(links) AS title, rank / len(links) AS share FROM s2 WHERE len(links) > 0),
in3 AS (SELECT title, sum(share) AS inflow FROM sh3 GROUP BY title),
s3 AS (SELECT coalesce(a.title, b.title) AS title, coalesce(a.links, []) AS links,
               0.15 + 0.85 * coalesce(b.inflow, 0.0) AS rank
        FROM s2 a FULL JOIN in3 b ON a.title = b.title)
SELECT title, rank FROM s3
