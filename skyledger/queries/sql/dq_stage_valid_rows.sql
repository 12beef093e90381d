SELECT * FROM processed_weather WHERE COLUMNS(*) IS NOT NULL AND local_time > '1900-01-01'
