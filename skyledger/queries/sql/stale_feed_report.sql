SELECT city, fetched_at::DATE AS fetch_date, count(*) AS fetches,
    count(*) FILTER (age > 60) AS stale, count(*) FILTER (age < 0) AS ahead,
    median(age) AS median_age_minutes, max(age) AS max_age_minutes
FROM (SELECT DISTINCT *, (epoch_us(fetched_at) - epoch_us(observed_at)) / 6e7 AS age FROM timed)
WHERE fetched_at >= '1900-01-01'
GROUP BY ALL
