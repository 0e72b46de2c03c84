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
cuts(cut, c) AS (VALUES (0, 1136073600000), (1, 1167609600000)),
cur AS (SELECT cut, title, rev_id, ts_ms, links FROM rv JOIN cuts ON rv.ts_ms < cuts.c
  WHERE ts_ms > 0 AND links IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cut, title ORDER BY ts_ms DESC, rev_id DESC NULLS LAST, links DESC) = 1),
tok AS (SELECT cut, src, dst, pos FROM (
    SELECT cut, title AS src, unnest(links) AS dst, generate_subscripts(links, 1) AS pos FROM cur)
  WHERE dst IS DISTINCT FROM src),
pairs AS (SELECT cut, src, dst, min(pos) AS p FROM tok GROUP BY cut, src, dst),
e AS (SELECT cut, src, dst, count(*) OVER (PARTITION BY cut, src) AS d FROM pairs),
v AS (SELECT cut, title FROM cur UNION SELECT cut, dst FROM e),
r0 AS (SELECT cut, title, 1.0::DOUBLE AS rank FROM cur),
r1 AS (SELECT v.cut, v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v LEFT JOIN e x ON x.cut = v.cut AND x.dst = v.title LEFT JOIN r0 p ON p.cut = x.cut AND p.title = x.src
  GROUP BY v.cut, v.title),
r2 AS (SELECT v.cut, v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v LEFT JOIN e x ON x.cut = v.cut AND x.dst = v.title LEFT JOIN r1 p ON p.cut = x.cut AND p.title = x.src
  GROUP BY v.cut, v.title),
r3 AS (SELECT v.cut, v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v LEFT JOIN e x ON x.cut = v.cut AND x.dst = v.title LEFT JOIN r2 p ON p.cut = x.cut AND p.title = x.src
  GROUP BY v.cut, v.title),
r4 AS (SELECT v.cut, v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v LEFT JOIN e x ON x.cut = v.cut AND x.dst = v.title LEFT JOIN r3 p ON p.cut = x.cut AND p.title = x.src
  GROUP BY v.cut, v.title),
r5 AS (SELECT v.cut, v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v LEFT JOIN e x ON x.cut = v.cut AND x.dst = v.title LEFT JOIN r4 p ON p.cut = x.cut AND p.title = x.src
  GROUP BY v.cut, v.title),
r6 AS (SELECT v.cut, v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v LEFT JOIN e x ON x.cut = v.cut AND x.dst = v.title LEFT JOIN r5 p ON p.cut = x.cut AND p.title = x.src
  GROUP BY v.cut, v.title),
r7 AS (SELECT v.cut, v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v LEFT JOIN e x ON x.cut = v.cut AND x.dst = v.title LEFT JOIN r6 p ON p.cut = x.cut AND p.title = x.src
  GROUP BY v.cut, v.title),
r8 AS (SELECT v.cut, v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v LEFT JOIN e x ON x.cut = v.cut AND x.dst = v.title LEFT JOIN r7 p ON p.cut = x.cut AND p.title = x.src
  GROUP BY v.cut, v.title),
r9 AS (SELECT v.cut, v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v LEFT JOIN e x ON x.cut = v.cut AND x.dst = v.title LEFT JOIN r8 p ON p.cut = x.cut AND p.title = x.src
  GROUP BY v.cut, v.title),
r10 AS (SELECT v.cut, v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM v LEFT JOIN e x ON x.cut = v.cut AND x.dst = v.title LEFT JOIN r9 p ON p.cut = x.cut AND p.title = x.src
  GROUP BY v.cut, v.title),
a AS (SELECT title, rank FROM r10 WHERE cut = 0),
b AS (SELECT title, rank FROM r10 WHERE cut = 1)
SELECT coalesce(a.title, b.title) AS title, a.rank AS rank_a, b.rank AS rank_b, b.rank - a.rank AS delta
FROM a FULL JOIN b ON a.title = b.title
