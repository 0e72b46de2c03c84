WITH q AS (SELECT request_id,
    CASE WHEN regexp_full_match(iterations_text, '[+-]?\d+') THEN TRY_CAST(iterations_text AS INTEGER) END AS iterations,
    CASE WHEN regexp_full_match(cutoff_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
          AND (substr(cutoff_text, 20, 1) = 'Z'
               OR (CAST(substr(cutoff_text, 24, 2) AS INTEGER) <= 59
                   AND CAST(substr(cutoff_text, 21, 2) AS INTEGER) * 60
                       + CAST(substr(cutoff_text, 24, 2) AS INTEGER) <= 1080))
     THEN epoch_ms(try_strptime(substr(cutoff_text, 1, 19), '%Y-%m-%dT%H:%M:%S'))
          - CASE WHEN substr(cutoff_text, 20, 1) = 'Z' THEN 0
                 ELSE (CASE WHEN substr(cutoff_text, 20, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(cutoff_text, 21, 2) AS BIGINT) * 60
                         + CAST(substr(cutoff_text, 24, 2) AS BIGINT)) * 60000 END
END AS cutoff_ms,
    coalesce(mode, 'default') AS mode FROM run_requests),
w AS (SELECT *, CASE WHEN iterations IS NULL THEN 'bad_iterations' WHEN iterations < 1 THEN 'too_few_iterations'
                     WHEN cutoff_ms IS NULL THEN 'bad_cutoff'
                     WHEN mode NOT IN ('default', 'literal') THEN 'bad_mode' END AS reason FROM q)
SELECT request_id, iterations, cutoff_ms, mode, reason IS NULL AS accepted, reason FROM w
