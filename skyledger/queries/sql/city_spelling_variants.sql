SELECT *, first(city) OVER (PARTITION BY folded ORDER BY row_count DESC, city) AS preferred_city
FROM (
    SELECT city, trim(regexp_replace(lower(strip_accents(city)), '\s+', ' ', 'g'), ' ') AS folded, count(*) AS row_count
    FROM weather_history
    GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY folded) > 1
