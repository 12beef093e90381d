SELECT * EXCLUDE (batch_id, local_time), count(DISTINCT batch_id) AS batches, count(*) AS row_count,
    min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM weather_history
GROUP BY ALL
HAVING batches > 1
