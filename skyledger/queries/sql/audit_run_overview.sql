SELECT collector_id, batch_id,
    last(status ORDER BY start_time, status) FILTER (phase = 'ingest') AS ingest_status,
    last(status ORDER BY start_time, status) FILTER (phase = 'process') AS process_status,
    last(status ORDER BY start_time, status) FILTER (phase = 'dq') AS dq_status,
    last(status ORDER BY start_time, status) FILTER (phase = 'load') AS load_status,
    count(*) AS attempts,
    coalesce(sum(rows_processed) FILTER (loaded), 0)::BIGINT AS rows_loaded,
    min(start_time) AS started_at,
    (epoch_us(max(end_time)) - epoch_us(min(start_time))) / 1e6 AS elapsed_seconds
FROM attempts
GROUP BY ALL
