WITH fixes AS (
    SELECT DISTINCT raw, fields,
        [
            CASE
                WHEN f.field IN ('local_time', 'last_updated') THEN
                    CASE WHEN regexp_full_match(f.text, '\d\d/\d\d/\d{4} \d\d:\d\d')
                        THEN epoch(try_strptime(f.text, '%d/%m/%Y %H:%M')) END
                WHEN NOT regexp_full_match(f.text, '-?\d+,\d+') THEN NULL
                WHEN f.field = 'humidity' THEN try_cast(round(replace(f.text, ',', '.')::DOUBLE) AS INTEGER)
                ELSE replace(f.text, ',', '.')::DOUBLE
            END
            FOR f IN fields
        ] AS fixed
    FROM checked
    WHERE NOT null_fields
),
repaired AS (
    SELECT raw,
        [coalesce(fixed[i], fields[i].value) FOR i IN generate_series(1, 11)] AS v,
        [fields[i].field FOR i IN generate_series(1, 11) IF fixed[i] IS NOT NULL] AS names
    FROM fixes
)
SELECT raw.city, make_timestamp((v[1] * 1e6)::BIGINT) AS local_time,
    make_timestamp((v[2] * 1e6)::BIGINT) AS last_updated,
    v[3] AS temperature_c, raw.condition_desc, v[4] AS wind_kph, raw.wind_dir, v[5] AS pressure_mb, v[6] AS precip_mm,
    v[7]::BIGINT AS humidity, v[8] AS feelslike_c, v[9] AS windchill_c, v[10] AS dewpoint_c, v[11] AS gust_kph,
    raw.batch_id, array_to_string(names, ',') AS repaired_fields
FROM repaired
WHERE len(names) > 0 AND list_count(v) = 11 AND least(v[1], v[2]) >= epoch(TIMESTAMP '1900-01-01')
