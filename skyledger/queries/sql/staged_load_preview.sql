WITH staged AS (SELECT batch_id, count(*) AS staged_rows FROM staged_weather GROUP BY ALL),
stored AS (SELECT batch_id, count(*) AS found FROM weather_history GROUP BY ALL),
shared AS (
    SELECT batch_id, count(*) AS alike
    FROM (SELECT * FROM staged_weather INTERSECT ALL SELECT * FROM weather_history)
    GROUP BY ALL
)
SELECT batch_id, staged_rows, coalesce(found, 0) AS stored_rows, coalesce(alike, 0) AS unchanged_rows,
    staged_rows - unchanged_rows AS added_rows, stored_rows - unchanged_rows AS removed_rows,
    CASE WHEN stored_rows = 0 THEN 'new' WHEN added_rows + removed_rows = 0 THEN 'identical' ELSE 'changed' END
        AS verdict
FROM staged LEFT JOIN stored USING (batch_id) LEFT JOIN shared USING (batch_id)
