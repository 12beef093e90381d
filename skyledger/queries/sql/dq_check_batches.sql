SELECT DISTINCT raw.*, dq_type, CASE WHEN dq_type = 'duplicate_fields' THEN copies END AS dup_count
FROM (SELECT raw, copies, unnest(broken) AS dq_type FROM checked)
