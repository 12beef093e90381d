SELECT * EXCLUDE (source), if(dq_passed, 'success', 'failed') AS status, if(dq_passed, valid_rows, 0) AS rows_processed
FROM verdicts
WHERE source = 'processed'
