SELECT *
FROM run_audit
WINDOW run AS (PARTITION BY collector_id, batch_id)
QUALIFY NOT bool_or(phase = 'load' AND status = 'success') OVER run
    OR max(inserted_at) OVER run >= max(inserted_at) OVER () - INTERVAL 168 HOUR
