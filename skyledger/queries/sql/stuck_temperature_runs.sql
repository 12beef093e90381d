WITH steady AS (
    SELECT city, obs_hour, min(temperature_c) AS steady_c
    FROM timed
    GROUP BY ALL
    HAVING count(DISTINCT temperature_c) = 1
)
SELECT city, min(obs_hour) AS first_hour, max(obs_hour) AS last_hour, count(*) AS hours, steady_c AS temperature_c
FROM (SELECT *, obs_hour - to_hours(row_number() OVER (PARTITION BY city ORDER BY obs_hour)) AS unbroken,
    row_number() OVER (PARTITION BY city ORDER BY obs_hour)
        - row_number() OVER (PARTITION BY city, steady_c ORDER BY obs_hour) AS unchanged
    FROM steady)
GROUP BY city, steady_c, unbroken, unchanged
HAVING count(*) >= 6
