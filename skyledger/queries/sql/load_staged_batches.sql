SELECT * FROM weather_history UNION ALL SELECT * FROM staged_weather
