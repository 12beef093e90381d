SELECT *, count(*) AS copies
FROM (
    SELECT *, unnest([
        CASE WHEN temperature_c NOT BETWEEN -90 AND 60 THEN 'temperature' END,
        CASE WHEN humidity NOT BETWEEN 0 AND 100 THEN 'humidity' END,
        CASE WHEN pressure_mb NOT BETWEEN 850 AND 1100 THEN 'pressure' END,
        CASE WHEN wind_kph < 0 OR gust_kph < 0 OR precip_mm < 0 THEN 'negative_amount' END,
        CASE WHEN gust_kph < wind_kph THEN 'gust_below_wind' END,
        CASE WHEN dewpoint_c > temperature_c THEN 'dewpoint_above_temperature' END
    ]) AS check_name
    FROM weather_history
)
WHERE check_name IS NOT NULL
GROUP BY ALL
