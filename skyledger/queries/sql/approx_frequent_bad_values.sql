SELECT text AS bad_value, count(*) AS estimate, (sum(count(*)) OVER ())::BIGINT AS total
FROM (SELECT unnest(unreadable, recursive := true) FROM checked)
GROUP BY text
QUALIFY estimate >= 0.0075 * total
