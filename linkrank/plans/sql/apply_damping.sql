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
inf AS (SELECT dst AS title, sum(1.0 / d) AS inflow FROM e GROUP BY dst)
SELECT v.title, coalesce(inf.inflow, 0.0) AS inflow, 0.15 + 0.85 * coalesce(inf.inflow, 0.0) AS rank
FROM v LEFT JOIN inf ON inf.title = v.title
