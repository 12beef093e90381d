SELECT batch_id, row_count AS flat_rows, quarantine_rows, valid_rows AS loaded_rows, 1::BIGINT AS load_audits
FROM verdicts
WHERE source = 'files'
