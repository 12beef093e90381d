WITH rain AS (
    SELECT city, obs_date, count(*) AS hours, sum(hour_mm) AS day_mm
    FROM (SELECT city, obs_date, obs_hour, avg(precip_mm) AS hour_mm FROM readings GROUP BY ALL)
    GROUP BY ALL
),
sky AS (
    SELECT city, obs_date, first(sky ORDER BY seen DESC, sky) AS main_condition
    FROM (SELECT city, obs_date, lower(trim(condition_desc, ' ')) AS sky, count(*) AS seen FROM readings GROUP BY ALL)
    GROUP BY ALL
)
SELECT city, obs_date, count(*) AS readings, hours, min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
    avg(temperature_c) AS mean_temp_c, avg(humidity) AS mean_humidity, max(gust_kph) AS max_gust_kph,
    day_mm AS precip_mm, main_condition
FROM readings JOIN rain USING (city, obs_date) JOIN sky USING (city, obs_date)
GROUP BY ALL
