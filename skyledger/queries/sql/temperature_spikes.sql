SELECT now.city, now.obs_hour, now.temp_c, earlier.temp_c AS previous_c, later.temp_c AS next_c
FROM hourly AS now
JOIN hourly AS earlier ON earlier.city = now.city AND earlier.obs_hour = now.obs_hour - INTERVAL 1 HOUR
JOIN hourly AS later ON later.city = now.city AND later.obs_hour = now.obs_hour + INTERVAL 1 HOUR
WHERE round(now.temp_c - greatest(previous_c, next_c), 6) > 6 OR round(least(previous_c, next_c) - now.temp_c, 6) > 6
