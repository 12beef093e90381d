SELECT batch_id, dq_type,
    count(*) FILTER (flagged) AS flagged_rows,
    count(DISTINCT raw) FILTER (flagged) AS distinct_rows,
    flagged_rows / count(*) AS flagged_share
FROM checked UNPIVOT (flagged FOR dq_type IN (null_fields, bad_timestamps, duplicate_fields, bad_datatypes))
GROUP BY batch_id, dq_type
