SELECT loadable.* EXCLUDE (source)
FROM loadable JOIN verdicts USING (source, batch_id)
WHERE source = 'processed' AND dq_passed
