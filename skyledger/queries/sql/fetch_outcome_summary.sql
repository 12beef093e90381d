SELECT batch_id,
    CASE
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status = 429 THEN 'rate_limited'
        WHEN http_status >= 500 THEN 'server_error'
        WHEN http_status >= 400 THEN 'client_error'
        WHEN regexp_matches(body, '\S') AND NOT json_valid(body) THEN 'bad_json'
        WHEN usable THEN 'usable'
        ELSE 'empty'
    END AS outcome,
    count(*) AS requests,
    count(DISTINCT city_key) AS locations,
    count(*) / sum(count(*)) OVER (PARTITION BY batch_id) AS share
FROM responses
GROUP BY batch_id, outcome
