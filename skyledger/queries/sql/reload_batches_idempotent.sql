SELECT * FROM weather_history WHERE batch_id NOT IN (SELECT batch_id FROM staged_weather)
UNION ALL
SELECT * FROM staged_weather
