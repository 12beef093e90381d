SELECT city,
    if(wind_dir IN string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' '), wind_dir, 'other')
        AS direction,
    CASE WHEN wind_kph >= 50 THEN 50 WHEN wind_kph >= 30 THEN 30 ELSE 10 * floor(wind_kph / 10)::INTEGER END
        AS band_kph,
    count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS share,
    max(gust_kph) AS max_gust_kph
FROM readings
WHERE wind_kph >= 0
GROUP BY city, direction, band_kph
