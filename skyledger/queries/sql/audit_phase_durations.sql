SELECT run_date, phase, attempts, failures, clock_errors, list_avg(durations) AS mean_seconds,
    durations[(len(durations) + 1) // 2] AS p50_seconds,
    durations[(95 * len(durations) + 99) // 100] AS p95_seconds,
    durations[-1] AS max_seconds
FROM (
    SELECT start_time::DATE AS run_date, phase, count(*) AS attempts, count(*) FILTER (status = 'failed') AS failures,
        count(*) FILTER (duration < 0) AS clock_errors,
        list(duration ORDER BY duration) FILTER (duration >= 0) AS durations
    FROM (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration FROM attempts)
    GROUP BY ALL
)
