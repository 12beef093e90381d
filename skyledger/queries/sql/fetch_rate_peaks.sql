SELECT collector_id, requested_at::DATE AS request_date, count(*) AS requests,
    count(*) FILTER (http_status = 429) AS rate_limited, max(calls) AS peak_per_minute,
    first(requested_at ORDER BY calls DESC, requested_at) AS peak_at
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY collector_id ORDER BY epoch_us(requested_at) RANGE 59999999 PRECEDING) AS calls
    FROM responses
)
GROUP BY ALL
