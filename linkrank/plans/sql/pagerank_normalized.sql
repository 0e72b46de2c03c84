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
n0 AS (SELECT title, 1.0 / (SELECT count(*) FROM v) AS rank FROM v),
n1 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n0 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n0 p ON p.title = x.src GROUP BY v.title),
n2 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n1 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n1 p ON p.title = x.src GROUP BY v.title),
n3 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n2 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n2 p ON p.title = x.src GROUP BY v.title),
n4 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n3 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n3 p ON p.title = x.src GROUP BY v.title),
n5 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n4 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n4 p ON p.title = x.src GROUP BY v.title),
n6 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n5 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n5 p ON p.title = x.src GROUP BY v.title),
n7 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n6 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n6 p ON p.title = x.src GROUP BY v.title),
n8 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n7 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n7 p ON p.title = x.src GROUP BY v.title),
n9 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n8 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n8 p ON p.title = x.src GROUP BY v.title),
n10 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n9 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n9 p ON p.title = x.src GROUP BY v.title),
n11 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n10 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n10 p ON p.title = x.src GROUP BY v.title),
n12 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n11 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n11 p ON p.title = x.src GROUP BY v.title),
n13 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n12 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n12 p ON p.title = x.src GROUP BY v.title),
n14 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n13 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n13 p ON p.title = x.src GROUP BY v.title),
n15 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n14 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n14 p ON p.title = x.src GROUP BY v.title),
n16 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n15 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n15 p ON p.title = x.src GROUP BY v.title),
n17 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n16 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n16 p ON p.title = x.src GROUP BY v.title),
n18 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n17 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n17 p ON p.title = x.src GROUP BY v.title),
n19 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n18 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n18 p ON p.title = x.src GROUP BY v.title),
n20 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n19 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n19 p ON p.title = x.src GROUP BY v.title),
n21 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n20 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n20 p ON p.title = x.src GROUP BY v.title),
n22 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n21 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n21 p ON p.title = x.src GROUP BY v.title),
n23 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n22 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n22 p ON p.title = x.src GROUP BY v.title),
n24 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n23 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n23 p ON p.title = x.src GROUP BY v.title),
n25 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n24 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n24 p ON p.title = x.src GROUP BY v.title),
n26 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n25 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n25 p ON p.title = x.src GROUP BY v.title),
n27 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n26 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n26 p ON p.title = x.src GROUP BY v.title),
n28 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n27 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n27 p ON p.title = x.src GROUP BY v.title),
n29 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n28 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n28 p ON p.title = x.src GROUP BY v.title),
n30 AS (SELECT v.title, 0.15 / (SELECT count(*) FROM v)
      + 0.85 * (coalesce(sum(p.rank / x.d), 0)
                + (SELECT coalesce(sum(q.rank), 0) FROM n29 q WHERE q.title NOT IN (SELECT src FROM e))
                  / (SELECT count(*) FROM v)) AS rank
  FROM v LEFT JOIN e x ON x.dst = v.title LEFT JOIN n29 p ON p.title = x.src GROUP BY v.title)
SELECT title, rank FROM n30
