WITH r AS (SELECT row_number() OVER () AS rid, rev_id, title, links FROM revisions WHERE links IS NOT NULL),
t AS (SELECT rid, x, min(p) AS p FROM (SELECT rid, unnest(links) AS x, generate_subscripts(links, 1) AS p, title FROM r)
      WHERE x IS DISTINCT FROM title GROUP BY rid, x)
SELECT r.rev_id, r.title, coalesce((SELECT list(x ORDER BY p) FROM t WHERE t.rid = r.rid), []) AS links FROM r
