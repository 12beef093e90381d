SELECT batch_id, count(*) AS row_count, count(*) FILTER (valid) AS valid_rows,
    count(*) FILTER (null_fields) AS null_fields, count(*) FILTER (bad_timestamps) AS bad_timestamps,
    count(*) FILTER (duplicate_fields) AS duplicate_fields, count(*) FILTER (bad_datatypes) AS bad_datatypes,
    bool_and(len(broken) = 0) AS dq_passed
FROM checked
GROUP BY batch_id
