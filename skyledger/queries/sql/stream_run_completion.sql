SELECT collector_id, batch_id,
    min(start_time) FILTER (phase = 'ingest') AS started_at,
    min(end_time) FILTER (loaded) AS loaded_at,
    CASE
        WHEN loaded_at IS NULL THEN 'unfinished'
        WHEN loaded_at <= started_at + INTERVAL 1 HOUR THEN 'on_time'
        ELSE 'late'
    END AS verdict
FROM attempts
GROUP BY collector_id, batch_id
HAVING started_at IS NOT NULL
