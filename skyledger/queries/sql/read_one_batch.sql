SELECT *
FROM processed_weather
WHERE batch_id = (SELECT batch_id FROM processed_weather GROUP BY ALL ORDER BY count(*) DESC, batch_id DESC LIMIT 1)
