SELECT city, observed_at AS gap_start, lead(observed_at) OVER (PARTITION BY city ORDER BY observed_at) AS gap_end,
    date_diff('hour', obs_hour, date_trunc('hour', gap_end)) - 1 AS missing_hours
FROM (SELECT DISTINCT city, observed_at, obs_hour FROM timed)
QUALIFY gap_end > gap_start + INTERVAL 3 HOUR
