WITH spans AS (
    SELECT *, date_diff('hour', obs_hour, lead(obs_hour) OVER in_order) AS span, lead(temp_c) OVER in_order AS next_c
    FROM hourly
    WINDOW in_order AS (PARTITION BY city ORDER BY obs_hour)
)
SELECT *, false AS filled FROM hourly
UNION ALL
SELECT city, obs_hour + to_hours(step), temp_c + (next_c - temp_c) * step / span, 0, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM spans WHERE span <= 7)
