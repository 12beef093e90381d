SELECT collector_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, count(*) AS runs,
    recovered_batch_id
FROM (
    SELECT *, min(batch_id) FILTER (good) OVER (PARTITION BY collector_id ORDER BY batch_id DESC) AS recovered_batch_id
    FROM (SELECT collector_id, batch_id, bool_or(loaded) AS good FROM attempts GROUP BY ALL)
)
WHERE NOT good
GROUP BY collector_id, recovered_batch_id
HAVING count(*) >= 2
