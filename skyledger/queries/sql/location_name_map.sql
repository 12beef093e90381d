SELECT *, city_key = city AS same_name,
    count(*) OVER (PARTITION BY city) AS keys_for_city, count(*) OVER (PARTITION BY city_key) AS cities_for_key
FROM (
    SELECT city_key, name ->> '$' AS city, count(*) AS responses, max(requested_at) AS last_seen
    FROM (SELECT *, CASE WHEN usable THEN body -> '$.location.name' END AS name FROM responses)
    WHERE json_type(name) = 'VARCHAR'
    GROUP BY ALL
)
