SELECT city, observed_at, batch_id, temperature_c, condition_desc, wind_kph, wind_dir, pressure_mb, precip_mm,
    humidity, feelslike_c, windchill_c, dewpoint_c, gust_kph
FROM timed
QUALIFY 1 = row_number() OVER (
    PARTITION BY city
    ORDER BY (observed_at, batch_id, temperature_c, condition_desc, wind_kph, wind_dir, pressure_mb, precip_mm,
        humidity, feelslike_c, windchill_c, dewpoint_c, gust_kph) DESC
)
