WITH marked AS (
    SELECT *,
        observed_at > lag(observed_at) OVER (PARTITION BY city ORDER BY observed_at) + INTERVAL 2 HOUR AS after_pause
    FROM (SELECT city, observed_at, max(gust_kph) AS peak FROM timed WHERE gust_kph >= 50 GROUP BY ALL)
)
SELECT city, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS gust_times,
    max(peak) AS peak_gust_kph
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY city ORDER BY observed_at) AS episode FROM marked)
GROUP BY city, episode
