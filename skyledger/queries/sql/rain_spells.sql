SELECT city, min(obs_hour) AS first_hour, max(obs_hour) AS last_hour, count(*) AS hours,
    sum(rain) AS total_mm, max(rain) AS peak_mm
FROM (
    SELECT *, obs_hour - to_hours(row_number() OVER (PARTITION BY city ORDER BY obs_hour)) AS spell
    FROM (SELECT city, obs_hour, avg(greatest(precip_mm, 0)) AS rain FROM readings GROUP BY ALL)
    WHERE rain > 0
)
GROUP BY city, spell
