SELECT raw.*, copies AS dup_count, coalesce(array_to_string(broken, ','), '') AS broken_rules,
    if(valid, if(len(broken) > 0, 'both', 'staged'), if(len(broken) > 0, 'quarantined', 'neither')) AS outcome
FROM checked
