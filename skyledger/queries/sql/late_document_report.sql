SELECT file_name, batch_id, modified_at AS landed_at,
    (epoch_us(modified_at) - epoch_us(started_at)) / 6e7 AS delay_minutes
FROM (SELECT *, try_strptime(batch_id, '%Y%m%d_%H%M%S') AS started_at FROM files WHERE batch_id IS NOT NULL)
WHERE modified_at > started_at + INTERVAL 1 HOUR
