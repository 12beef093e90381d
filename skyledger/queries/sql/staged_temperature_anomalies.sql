WITH norms AS (
    SELECT city, hour(observed_at) AS hour_of_day, avg(temperature_c) AS normal_c, stddev_samp(temperature_c) AS spread
    FROM readings
    GROUP BY ALL
    HAVING count(*) >= 5 AND count(DISTINCT temperature_c) > 1
)
SELECT city, observed_at, temperature_c, normal_c, temperature_c - normal_c AS anomaly_c, anomaly_c / spread AS z_score
FROM (
    SELECT DISTINCT * EXCLUDE (batch_id, local_time, fetched_at, times), hour(observed_at) AS hour_of_day
    FROM placed
    WHERE staged
)
LEFT JOIN norms USING (city, hour_of_day)
