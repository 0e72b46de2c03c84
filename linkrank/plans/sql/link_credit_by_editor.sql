WITH rv AS (SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
          AND (substr(ts_text, 20, 1) = 'Z'
               OR (CAST(substr(ts_text, 24, 2) AS INTEGER) <= 59
                   AND CAST(substr(ts_text, 21, 2) AS INTEGER) * 60
                       + CAST(substr(ts_text, 24, 2) AS INTEGER) <= 1080))
     THEN epoch_ms(try_strptime(substr(ts_text, 1, 19), '%Y-%m-%dT%H:%M:%S'))
          - CASE WHEN substr(ts_text, 20, 1) = 'Z' THEN 0
                 ELSE (CASE WHEN substr(ts_text, 20, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(ts_text, 21, 2) AS BIGINT) * 60
                         + CAST(substr(ts_text, 24, 2) AS BIGINT)) * 60000 END
END AS ts_ms FROM revisions),
cur AS (SELECT title, rev_id, ts_ms, links FROM rv
  WHERE ts_ms > 0 AND ts_ms < 1167609600000 AND links IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY ts_ms DESC, rev_id DESC NULLS LAST, links DESC) = 1),
tok AS (SELECT title AS src, ts_ms, dst, pos FROM (
    SELECT title, ts_ms, unnest(links) AS dst, generate_subscripts(links, 1) AS pos FROM cur)
  WHERE dst IS DISTINCT FROM title),
pairs AS (SELECT src, dst, min(pos) AS first_pos FROM tok GROUP BY src, dst),
e AS (SELECT src, dst, CAST(row_number() OVER (PARTITION BY src ORDER BY first_pos) AS INTEGER) AS pos,
             count(*) OVER (PARTITION BY src) AS d FROM pairs),
v AS (SELECT title FROM cur UNION SELECT dst FROM e),
r0 AS (SELECT title, 1.0::DOUBLE AS rank FROM cur),
r1 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v v LEFT JOIN e x ON x.dst = v.title LEFT JOIN r0 p ON p.title = x.src
  GROUP BY v.title),
r2 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v v LEFT JOIN e x ON x.dst = v.title LEFT JOIN r1 p ON p.title = x.src
  GROUP BY v.title),
r3 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v v LEFT JOIN e x ON x.dst = v.title LEFT JOIN r2 p ON p.title = x.src
  GROUP BY v.title),
r4 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v v LEFT JOIN e x ON x.dst = v.title LEFT JOIN r3 p ON p.title = x.src
  GROUP BY v.title),
r5 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v v LEFT JOIN e x ON x.dst = v.title LEFT JOIN r4 p ON p.title = x.src
  GROUP BY v.title),
r6 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v v LEFT JOIN e x ON x.dst = v.title LEFT JOIN r5 p ON p.title = x.src
  GROUP BY v.title),
r7 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v v LEFT JOIN e x ON x.dst = v.title LEFT JOIN r6 p ON p.title = x.src
  GROUP BY v.title),
r8 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v v LEFT JOIN e x ON x.dst = v.title LEFT JOIN r7 p ON p.title = x.src
  GROUP BY v.title),
r9 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v v LEFT JOIN e x ON x.dst = v.title LEFT JOIN r8 p ON p.title = x.src
  GROUP BY v.title),
r10 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v v LEFT JOIN e x ON x.dst = v.title LEFT JOIN r9 p ON p.title = x.src
  GROUP BY v.title),
counted AS (SELECT title, ts_ms, editor, links FROM rv WHERE ts_ms > 0 AND ts_ms < 1167609600000 AND links IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title, ts_ms ORDER BY rev_id DESC NULLS LAST, links DESC, editor DESC NULLS LAST) = 1),
history AS (SELECT e.src, e.dst, c.ts_ms, c.editor, list_contains(c.links, e.dst) AS has FROM e JOIN counted c ON c.title = e.src),
gap AS (SELECT src, dst, coalesce(max(ts_ms) FILTER (NOT has), 0) AS last_without FROM history GROUP BY src, dst),
added AS (SELECT h.src, h.dst, arg_min(struct_pack(editor := h.editor), h.ts_ms).editor AS editor
          FROM history h JOIN gap g ON g.src = h.src AND g.dst = h.dst AND h.ts_ms > g.last_without GROUP BY h.src, h.dst)
SELECT a.editor, count(*) AS n_links, sum(p.rank / e.d) AS rank_passed
FROM added a JOIN e ON e.src = a.src AND e.dst = a.dst JOIN r10 p ON p.title = a.src GROUP BY a.editor
