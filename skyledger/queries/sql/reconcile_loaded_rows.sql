WITH audited AS (
    SELECT batch_id, sum(claimed) AS claimed, count(*) FILTER (loads > 1) AS doubles
    FROM (
        SELECT collector_id, batch_id, sum(rows_processed) FILTER (loaded) AS claimed, count(*) FILTER (loaded) AS loads
        FROM attempts
        GROUP BY ALL
    )
    GROUP BY batch_id
)
SELECT batch_id, coalesce(claimed, 0)::BIGINT AS audited_rows, coalesce(found, 0) AS stored_rows,
    stored_rows - audited_rows AS difference, coalesce(doubles, 0) AS double_loads,
    CASE
        WHEN difference <> 0 THEN 'mismatch'
        WHEN double_loads > 0 THEN 'loaded_twice'
        WHEN stored_rows = 0 THEN 'not_loaded'
        ELSE 'ok'
    END AS verdict
FROM audited FULL JOIN (SELECT batch_id, count(*) AS found FROM weather_history GROUP BY ALL) USING (batch_id)
