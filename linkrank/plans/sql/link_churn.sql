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
c AS (SELECT rev_id, arg_max(title, (ingested_at, links)) AS title, arg_max(ts_ms, (ingested_at, links)) AS ts_ms,
             arg_max(links, (ingested_at, links)) AS links
      FROM rv WHERE ts_ms > 0 AND links IS NOT NULL GROUP BY rev_id),
s AS (SELECT *, list_distinct(list_filter(links, lambda x: x IS DISTINCT FROM title)) AS ls FROM c),
p AS (SELECT *, coalesce(lag(ls) OVER (PARTITION BY title ORDER BY ts_ms, rev_id), []) AS prev FROM s)
SELECT title, rev_id, ts_ms,
       CAST(len(list_filter(ls, lambda x: NOT list_contains(prev, x))) AS INTEGER) AS n_added,
       CAST(len(list_filter(prev, lambda x: NOT list_contains(ls, x))) AS INTEGER) AS n_removed FROM p
