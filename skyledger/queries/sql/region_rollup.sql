WITH located AS (
    SELECT readings.*, coalesce(country, '(unknown)') AS country, coalesce(region, '(unknown)') AS region
    FROM readings LEFT JOIN places USING (city)
)
SELECT obs_date, scope, country, region, count(DISTINCT city) AS cities, count(*) AS readings,
    avg(temperature_c) AS mean_temp_c, max(gust_kph) AS max_gust_kph
FROM (
    SELECT *, 'region' AS scope FROM located
    UNION ALL SELECT * REPLACE ('(all)' AS region), 'country' FROM located
    UNION ALL SELECT * REPLACE ('(all)' AS region, '(all)' AS country), 'all' FROM located
)
GROUP BY ALL
