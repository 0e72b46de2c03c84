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
kept AS (SELECT t.src, t.dst, t.pos FROM tok t
  WHERE NOT coalesce(contains(CAST(t.ts_ms AS VARCHAR), t.dst), false)
    AND NOT EXISTS (SELECT 1 FROM tok p WHERE p.src = t.src AND p.pos < t.pos AND contains(p.dst, t.dst))),
e AS (SELECT src, dst, CAST(row_number() OVER (PARTITION BY src ORDER BY pos) AS INTEGER) AS pos,
             count(*) OVER (PARTITION BY src) AS d FROM kept),
v AS (SELECT title FROM cur UNION SELECT dst FROM e),
vv AS (SELECT title FROM v UNION SELECT ''),
deg AS (SELECT vv.title, (SELECT count(*) FROM e WHERE e.src = vv.title) AS n FROM vv),
ee AS (SELECT e.src, e.dst, deg.n + 1 AS d FROM e JOIN deg ON deg.title = e.src
       UNION ALL SELECT title AS src, '' AS dst, n + 1 AS d FROM deg),
r0 AS (SELECT title, 1.0::DOUBLE AS rank FROM cur),
r1 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM vv v LEFT JOIN ee x ON x.dst = v.title LEFT JOIN r0 p ON p.title = x.src
  GROUP BY v.title),
r2 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM vv v LEFT JOIN ee x ON x.dst = v.title LEFT JOIN r1 p ON p.title = x.src
  GROUP BY v.title),
r3 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM vv v LEFT JOIN ee x ON x.dst = v.title LEFT JOIN r2 p ON p.title = x.src
  GROUP BY v.title),
r4 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM vv v LEFT JOIN ee x ON x.dst = v.title LEFT JOIN r3 p ON p.title = x.src
  GROUP BY v.title),
r5 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM vv v LEFT JOIN ee x ON x.dst = v.title LEFT JOIN r4 p ON p.title = x.src
  GROUP BY v.title),
r6 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM vv v LEFT JOIN ee x ON x.dst = v.title LEFT JOIN r5 p ON p.title = x.src
  GROUP BY v.title),
r7 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM vv v LEFT JOIN ee x ON x.dst = v.title LEFT JOIN r6 p ON p.title = x.src
  GROUP BY v.title),
r8 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM vv v LEFT JOIN ee x ON x.dst = v.title LEFT JOIN r7 p ON p.title = x.src
  GROUP BY v.title),
r9 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM vv v LEFT JOIN ee x ON x.dst = v.title LEFT JOIN r8 p ON p.title = x.src
  GROUP BY v.title),
r10 AS (SELECT v.title, 0.15 + 0.85 * coalesce(sum(p.rank / x.d), 0) AS rank
  FROM vv v LEFT JOIN ee x ON x.dst = v.title LEFT JOIN r9 p ON p.title = x.src
  GROUP BY v.title)
SELECT title, rank FROM r10
