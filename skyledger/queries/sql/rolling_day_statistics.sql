WITH pressures AS (SELECT city, obs_hour, avg(pressure_mb) AS pressure FROM readings GROUP BY ALL)
SELECT now.city, now.obs_hour, count(*) AS readings_24h, avg(temperature_c) AS mean_temp_c,
    min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
    now.pressure - earlier.pressure AS pressure_change_3h
FROM pressures AS now
LEFT JOIN pressures AS earlier ON earlier.city = now.city AND earlier.obs_hour = now.obs_hour - INTERVAL 3 HOUR
JOIN readings ON readings.city = now.city AND readings.obs_hour BETWEEN now.obs_hour - INTERVAL 23 HOUR AND now.obs_hour
GROUP BY ALL
