SELECT settings_id, collector_id, status,
    (SELECT count(*) FROM configured WHERE configured.settings_id = settings.settings_id) AS locations,
    row_number() OVER (PARTITION BY collector_id ORDER BY saved_at DESC, settings_id DESC) = 1 AS is_current
FROM settings
