SELECT left(batch_id, 8) AS batch_day, count(DISTINCT batch_id) AS batches, sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after, rows_before - rows_after AS rows_removed
FROM (SELECT *, count(*) AS copies FROM weather_history GROUP BY ALL)
GROUP BY batch_day
