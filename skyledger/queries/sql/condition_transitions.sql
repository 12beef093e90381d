WITH skies AS (
    SELECT city, obs_hour, first(sky ORDER BY seen DESC, sky) AS sky
    FROM (SELECT city, obs_hour, lower(trim(condition_desc, ' ')) AS sky, count(*) AS seen FROM readings GROUP BY ALL)
    GROUP BY city, obs_hour
)
SELECT now.sky AS from_condition, later.sky AS to_condition, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY now.sky) AS probability
FROM skies AS now JOIN skies AS later ON later.city = now.city AND later.obs_hour = now.obs_hour + INTERVAL 1 HOUR
GROUP BY now.sky, later.sky
