WITH runs AS (
    SELECT collector_id, batch_id, date_trunc('hour', min(start_time)) AS run_hour FROM attempts GROUP BY ALL
),
missed AS (
    SELECT collector_id, unnest(range(min(run_hour), max(run_hour), INTERVAL 1 HOUR)) AS missed_hour
    FROM runs
    GROUP BY collector_id
    EXCEPT SELECT collector_id, run_hour FROM runs
),
in_force AS (
    SELECT collector_id, missed_hour, settings_id
    FROM missed JOIN settings USING (collector_id)
    WHERE status = 'ok' AND saved_at <= missed_hour
    QUALIFY row_number() OVER (PARTITION BY collector_id, missed_hour ORDER BY saved_at DESC, settings_id DESC) = 1
)
SELECT collector_id, missed_hour, strftime(missed_hour, '%Y%m%d_%H%M%S') AS backfill_batch_id, settings_id, city_key,
    coords
FROM in_force JOIN configured USING (collector_id, settings_id)
