WITH runs AS (
    SELECT collector_id, batch_id, date_trunc('hour', min(start_time)) AS run_hour FROM attempts GROUP BY ALL
),
gaps AS (
    SELECT collector_id,
        range(run_hour + INTERVAL 1 HOUR, lead(run_hour) OVER in_order, INTERVAL 1 HOUR) AS missed
    FROM runs
    WINDOW in_order AS (PARTITION BY collector_id ORDER BY run_hour)
)
SELECT collector_id, missed_hour, strftime(missed_hour, '%Y%m%d_%H%M%S') AS backfill_batch_id, gap_hours
FROM (SELECT collector_id, unnest(missed) AS missed_hour, len(missed) AS gap_hours FROM gaps)
