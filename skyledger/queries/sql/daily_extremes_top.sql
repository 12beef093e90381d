WITH scores AS (
    SELECT obs_date, city, max(temperature_c) AS hottest, min(temperature_c) AS coldest,
        max(gust_kph) AS windiest, max(precip_mm) AS wettest
    FROM timed
    WHERE temperature_c BETWEEN -90 AND 60
    GROUP BY ALL
)
SELECT obs_date, category,
    row_number() OVER (PARTITION BY obs_date, category ORDER BY if(category = 'coldest', score, -score), city)::INTEGER
        AS ranking,
    city, score
FROM scores UNPIVOT (score FOR category IN (hottest, coldest, windiest, wettest))
QUALIFY ranking <= 10
