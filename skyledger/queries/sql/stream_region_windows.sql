SELECT coalesce(country, '(unknown)') AS country, coalesce(region, '(unknown)') AS region,
    obs_hour - to_hours(hour(obs_hour) % 3 + earlier) AS period_start,
    count(*) AS row_count, avg(temperature_c) AS mean_temp_c, max(gust_kph) AS max_gust_kph,
    count(*) FILTER (precip_mm > 0) AS wet_rows
FROM (SELECT *, unnest([0, 3]) AS earlier FROM timed) LEFT JOIN places USING (city)
GROUP BY ALL
