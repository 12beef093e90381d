SELECT phase,
    coalesce(regexp_replace(string_split(nullif(error_message, ''), chr(10))[1], '[0-9]+', '#', 'g'), '(none)')
        AS error_kind,
    count(*) AS failures, count(DISTINCT collector_id) AS collectors, count(DISTINCT batch_id) AS batches,
    min(start_time) AS first_seen, max(start_time) AS last_seen
FROM attempts
WHERE status = 'failed'
GROUP BY ALL
