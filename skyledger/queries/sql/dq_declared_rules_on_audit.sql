SELECT DISTINCT * EXCLUDE (sharing), CASE WHEN dq_type = 'duplicate_fields' THEN sharing END AS dup_count
FROM (
    SELECT *, unnest([
        CASE WHEN batch_id || phase || status || rows_processed IS NULL THEN 'null_fields' END,
        CASE WHEN start_time < '1900-01-01' OR end_time < start_time THEN 'bad_timestamps' END,
        CASE WHEN sharing > 1 THEN 'duplicate_fields' END
    ]) AS dq_type
    FROM (SELECT *, count(*) OVER (PARTITION BY collector_id, batch_id, phase, status) AS sharing FROM run_audit)
)
WHERE dq_type IS NOT NULL
