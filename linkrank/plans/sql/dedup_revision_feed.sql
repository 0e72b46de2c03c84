SELECT rev_id, article_id, title, ts_text, editor, editor_id, minor, links, comment, ingested_at
FROM revisions
QUALIFY row_number() OVER (PARTITION BY rev_id ORDER BY ingested_at, title DESC, ts_text DESC,
                                                    links DESC NULLS LAST, article_id DESC, editor DESC,
                                                    editor_id DESC, minor DESC, comment DESC) = 1
