SELECT rev_id, title, list_filter(links, lambda x: x IS DISTINCT FROM title) AS links
FROM revisions WHERE links IS NOT NULL
