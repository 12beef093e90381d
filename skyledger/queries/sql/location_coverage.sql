WITH runs AS (
    SELECT collector_id, batch_id, settings_id
    FROM (SELECT collector_id, batch_id, min(requested_at) AS began_at FROM responses GROUP BY ALL)
    JOIN settings USING (collector_id)
    WHERE status = 'ok' AND saved_at <= began_at
    QUALIFY row_number() OVER (PARTITION BY collector_id, batch_id ORDER BY saved_at DESC, settings_id DESC) = 1
)
SELECT collector_id, batch_id, city_key, settings_id, count(request_id) AS requests,
    if(requests = 0, 'not_requested', 'failed') AS reason
FROM runs
JOIN configured USING (collector_id, settings_id)
LEFT JOIN responses USING (collector_id, batch_id, city_key)
GROUP BY collector_id, batch_id, city_key, settings_id
HAVING count(*) FILTER (usable) = 0
