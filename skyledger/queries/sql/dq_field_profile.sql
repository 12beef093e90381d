WITH cells AS (
    SELECT batch_id, true AS is_typed, unnest(fields, recursive := true) FROM checked
    UNION ALL
    SELECT batch_id, false, unnest(['city', 'condition_desc', 'wind_dir']), unnest([city, condition_desc, wind_dir]),
        NULL
    FROM processed_weather
)
SELECT batch_id, field, count(*) AS row_count,
    count(*) - count(text) AS nulls,
    count(text) FILTER (is_typed AND value IS NULL) AS unreadable,
    count(DISTINCT text) AS distinct_values,
    max(length(text))::INTEGER AS max_length,
    min(value) FILTER (field NOT IN ('local_time', 'last_updated')) AS min_value,
    max(value) FILTER (field NOT IN ('local_time', 'last_updated')) AS max_value
FROM cells
GROUP BY ALL
