WITH objects AS (
    SELECT file_name, 14 - list_count([*COLUMNS(* EXCLUDE (source, file_name, batch_id))]) AS missing
    FROM flat
    WHERE source = 'files' AND file_name IN (SELECT file_name FROM files WHERE json_type(value) = 'OBJECT')
)
SELECT file_name, batch_id,
    CASE
        WHEN batch_id IS NULL THEN 'stray'
        WHEN blank THEN 'blank'
        WHEN json_type(value) = 'ARRAY' THEN 'array'
        WHEN missing IS NULL THEN 'corrupt'
        WHEN missing > 0 THEN 'incomplete'
        ELSE 'complete'
    END AS verdict,
    missing::INTEGER AS missing_fields
FROM files LEFT JOIN objects USING (file_name)
