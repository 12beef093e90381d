SELECT collector_id, batch_id,
    CASE
        WHEN bool_or(phase = 'dq' AND coalesce(error_message, '') = '') THEN 'load'
        WHEN bool_or(phase = 'process' AND status = 'success') THEN 'dq'
        WHEN bool_or(phase = 'ingest' AND status = 'success' AND coalesce(rows_processed, 1) > 0) THEN 'process'
        ELSE 'ingest'
    END AS resume_phase,
    max(start_time) AS last_attempt_at,
    last(error_message ORDER BY start_time, error_message) FILTER (error_message <> '') AS last_error
FROM attempts
GROUP BY collector_id, batch_id
HAVING NOT bool_or(loaded)
