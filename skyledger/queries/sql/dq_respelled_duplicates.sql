SELECT * EXCLUDE (unreadable_texts) FROM (
    SELECT * EXCLUDE (raw), count(DISTINCT raw) AS spellings, count(*) AS row_count
    FROM (
        SELECT typed.* REPLACE (raw.local_time AS local_time, raw.last_updated AS last_updated), raw,
            [
                if(typed.temperature_c IS NULL, raw.temperature_c, NULL),
                if(typed.wind_kph IS NULL, raw.wind_kph, NULL),
                if(typed.pressure_mb IS NULL, raw.pressure_mb, NULL),
                if(typed.precip_mm IS NULL, raw.precip_mm, NULL),
                if(typed.humidity IS NULL, raw.humidity, NULL),
                if(typed.feelslike_c IS NULL, raw.feelslike_c, NULL),
                if(typed.windchill_c IS NULL, raw.windchill_c, NULL),
                if(typed.dewpoint_c IS NULL, raw.dewpoint_c, NULL),
                if(typed.gust_kph IS NULL, raw.gust_kph, NULL)
            ] AS unreadable_texts
        FROM checked
    )
    GROUP BY ALL
    HAVING spellings > 1
)
