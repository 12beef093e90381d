SELECT DISTINCT * EXCLUDE (local_time, batch_id) RENAME (last_updated AS observed_at)
FROM (SELECT typed.* FROM judged WHERE source = 'responses' AND NOT null_fields AND NOT bad_datatypes)
WHERE local_time >= '1900-01-01' AND last_updated >= '1900-01-01'
