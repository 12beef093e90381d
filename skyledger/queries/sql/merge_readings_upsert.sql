SELECT city, observed_at, temperature_c, condition_desc, wind_kph, wind_dir, pressure_mb, precip_mm, humidity,
    feelslike_c, windchill_c, dewpoint_c, gust_kph, batch_id,
    CASE
        WHEN bool_and(staged) OVER (PARTITION BY city, observed_at) THEN 'inserted'
        WHEN staged THEN 'updated'
        ELSE 'kept'
    END AS change
FROM placed
QUALIFY 1 = row_number() OVER (
    PARTITION BY city, observed_at
    ORDER BY (batch_id, staged, temperature_c, condition_desc, wind_kph, wind_dir, pressure_mb, precip_mm, humidity,
        feelslike_c, windchill_c, dewpoint_c, gust_kph) DESC
)
