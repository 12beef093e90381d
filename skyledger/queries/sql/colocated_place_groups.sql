WITH RECURSIVE reached AS (
    SELECT city, city AS member FROM places
    UNION
    SELECT reached.city, other FROM reached JOIN distances ON distances.city = member AND metres <= 5000
)
SELECT city, min(member) AS group_city, count(*) AS group_size FROM reached GROUP BY city
