WITH versions AS (
    SELECT settings_id, collector_id, saved_at,
        row_number() OVER (PARTITION BY collector_id ORDER BY saved_at, settings_id) AS version
    FROM settings
    WHERE status = 'ok'
),
listed AS (
    SELECT *, version - row_number() OVER (PARTITION BY collector_id, city_key, coords ORDER BY version) AS stretch
    FROM versions JOIN configured USING (settings_id, collector_id)
),
periods AS (
    SELECT collector_id, city_key, coords, arg_min(settings_id, version) AS first_settings_id,
        min(saved_at) AS valid_from, max(version) + 1 AS version
    FROM listed
    GROUP BY collector_id, city_key, coords, stretch
)
SELECT collector_id, city_key, first_settings_id, periods.coords, valid_from, versions.saved_at AS valid_to,
    CASE WHEN listed.settings_id IS NOT NULL THEN 'changed' WHEN valid_to IS NOT NULL THEN 'removed' END AS ended_by
FROM periods
LEFT JOIN versions USING (collector_id, version)
LEFT JOIN listed USING (collector_id, city_key, version)
