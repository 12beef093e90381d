WITH nearest AS (
    SELECT city, other
    FROM distances
    WHERE metres <= 50000 AND city IN (SELECT city FROM hourly) AND other IN (SELECT city FROM hourly)
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY metres, other) <= 5
)
SELECT own.city, own.obs_hour, own.temp_c, median(near.temp_c) AS neighbour_c, count(*) AS neighbours
FROM hourly AS own
JOIN nearest USING (city)
JOIN hourly AS near ON near.city = nearest.other AND near.obs_hour = own.obs_hour
GROUP BY ALL
HAVING neighbours >= 2 AND round(abs(own.temp_c - neighbour_c), 6) > 8
