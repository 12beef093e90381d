SELECT city, obs_date, count(*) AS readings,
    min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c, avg(temperature_c) AS mean_temp_c
FROM (
    SELECT DISTINCT * EXCLUDE (batch_id, local_time, fetched_at, times, staged)
    FROM placed
    WHERE staged OR batch_id NOT IN (SELECT batch_id FROM staged_weather)
)
GROUP BY ALL
