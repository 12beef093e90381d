-- The relations that the statements in this folder build on. Each statement is run as the body of this WITH clause.
WITH RECURSIVE

-- The provider's responses, each request once, and whether it gave a document.
responses AS (
    SELECT DISTINCT *,
        coalesce(http_status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{\s*"'), false) AS usable
    FROM api_responses
),
landed AS (
    SELECT replace(lower(city_key), ' ', '_') || '_weather_' || batch_id || '.json' AS file_name, *
    FROM responses
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY requested_at DESC, request_id DESC) = 1
),

-- Landed files, with their JSON value if they hold one.
files AS (
    SELECT *,
        nullif(regexp_extract(file_name, '_(\d{8}_\d{6})\.json$', 1), '') AS batch_id,
        NOT regexp_matches(content, '\S') AS blank,
        CASE WHEN json_valid(content) THEN content::JSON END AS value
    FROM raw_files
),
documents AS (
    SELECT 'files' AS source, file_name, batch_id,
        unnest(CASE WHEN json_type(value) = 'ARRAY' THEN value -> '$[*]' ELSE [value] END) AS document
    FROM files
    WHERE batch_id IS NOT NULL AND NOT blank
    UNION ALL SELECT 'landed', file_name, batch_id, body::JSON FROM landed
    UNION ALL SELECT 'responses', NULL, batch_id, body::JSON FROM responses WHERE usable
),

-- Flat rows of text from every source: 'files', 'landed', 'responses' and 'processed'.
flat AS (
    SELECT source, file_name,
        document ->> '$.location.name' AS city,
        document ->> '$.location.localtime' AS local_time,
        document ->> '$.current.last_updated' AS last_updated,
        document ->> '$.current.temp_c' AS temperature_c,
        document ->> '$.current.condition.text' AS condition_desc,
        document ->> '$.current.wind_kph' AS wind_kph,
        document ->> '$.current.wind_dir' AS wind_dir,
        document ->> '$.current.pressure_mb' AS pressure_mb,
        document ->> '$.current.precip_mm' AS precip_mm,
        document ->> '$.current.humidity' AS humidity,
        document ->> '$.current.feelslike_c' AS feelslike_c,
        document ->> '$.current.windchill_c' AS windchill_c,
        document ->> '$.current.dewpoint_c' AS dewpoint_c,
        document ->> '$.current.gust_kph' AS gust_kph,
        batch_id
    FROM documents
    UNION ALL SELECT 'processed', NULL, * FROM processed_weather
),

-- Each flat row as two structs of the same 15 columns: `raw` as it is, and `typed` with values or nulls.
parsed AS (
    SELECT source,
        struct_pack(*COLUMNS(* EXCLUDE (source, file_name))) AS raw,
        [
            CASE WHEN regexp_full_match(t, '\s*\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):\d\d?(:\d\d?(\.\d+)?)?)?\s*')
                THEN try_cast(trim(t) AS TIMESTAMP) END
            FOR t IN [local_time, last_updated]
        ] AS times,
        [
            CASE WHEN regexp_full_match(n, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                AND isfinite(try_cast(n AS DOUBLE)) THEN try_cast(n AS DOUBLE) END
            FOR n IN [
                temperature_c, wind_kph, pressure_mb, precip_mm, humidity, feelslike_c, windchill_c, dewpoint_c,
                gust_kph
            ]
        ] AS numbers,
        struct_pack(
            city, local_time := times[1], last_updated := times[2], temperature_c := numbers[1], condition_desc,
            wind_kph := numbers[2], wind_dir, pressure_mb := numbers[3], precip_mm := numbers[4],
            humidity := try_cast(round(numbers[5]) AS INTEGER)::BIGINT, feelslike_c := numbers[6],
            windchill_c := numbers[7], dewpoint_c := numbers[8], gust_kph := numbers[9], batch_id
        ) AS typed
    FROM flat
),
with_fields AS (
    SELECT source, raw, typed,
        list_zip(
            ['local_time', 'last_updated', 'temperature_c', 'wind_kph', 'pressure_mb', 'precip_mm', 'humidity',
                'feelslike_c', 'windchill_c', 'dewpoint_c', 'gust_kph'],
            [raw.local_time, raw.last_updated, raw.temperature_c, raw.wind_kph, raw.pressure_mb, raw.precip_mm,
                raw.humidity, raw.feelslike_c, raw.windchill_c, raw.dewpoint_c, raw.gust_kph],
            [epoch(typed.local_time), epoch(typed.last_updated), typed.temperature_c, typed.wind_kph,
                typed.pressure_mb, typed.precip_mm, typed.humidity, typed.feelslike_c, typed.windchill_c,
                typed.dewpoint_c, typed.gust_kph]
        )::STRUCT(field VARCHAR, text VARCHAR, value DOUBLE)[] AS fields
    FROM parsed
),

-- Every flat row with what the quality check finds in it.
judged AS (
    SELECT *,
        raw.batch_id AS batch_id,
        count(*) OVER (PARTITION BY source, raw) AS copies,
        [f FOR f IN fields IF f.text IS NOT NULL AND f.value IS NULL] AS unreadable,
        raw.city || raw.condition_desc || raw.wind_dir IS NULL
            OR len([f FOR f IN fields IF f.text IS NULL]) > 0 AS null_fields,
        typed.local_time IS NULL OR coalesce(typed.last_updated < '1900-01-01', true) AS bad_timestamps,
        copies > 1 AS duplicate_fields,
        len([f FOR f IN unreadable IF f.field <> 'last_updated']) > 0 AS bad_datatypes,
        NOT null_fields AND raw.local_time > '1900-01-01' AS valid,
        list_where(
            ['null_fields', 'bad_timestamps', 'duplicate_fields', 'bad_datatypes'],
            [null_fields, bad_timestamps, duplicate_fields, bad_datatypes]
        ) AS broken
    FROM with_fields
),
checked AS (SELECT * FROM judged WHERE source = 'processed'),
verdicts AS (
    SELECT source, batch_id,
        sum(copies)::BIGINT AS row_count,
        sum(copies * valid::INT)::BIGINT AS valid_rows,
        sum(len(broken))::BIGINT AS quarantine_rows,
        quarantine_rows = 0 AS dq_passed
    FROM (SELECT DISTINCT source, batch_id, raw, copies, valid, broken FROM judged)
    GROUP BY source, batch_id
),
loadable AS (
    SELECT source, typed.* REPLACE (raw.local_time AS local_time, raw.last_updated AS last_updated)
    FROM judged
    WHERE valid
),

-- Rows of the history and of staging that have a usable measuring time.
placed AS (
    SELECT *, observed_at::DATE AS obs_date, date_trunc('hour', observed_at) AS obs_hour
    FROM (
        SELECT *,
            [
                CASE WHEN regexp_full_match(t, '\s*\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):\d\d?(:\d\d?(\.\d+)?)?)?\s*')
                    THEN try_cast(trim(t) AS TIMESTAMP) END
                FOR t IN [local_time, last_updated]
            ] AS times,
            times[1] AS fetched_at,
            times[2] AS observed_at
        FROM (SELECT *, false AS staged FROM weather_history UNION ALL SELECT *, true FROM staged_weather)
    )
    WHERE observed_at >= '1900-01-01'
),
timed AS (SELECT * FROM placed WHERE NOT staged),
readings AS (SELECT DISTINCT * EXCLUDE (batch_id, local_time, fetched_at, times) FROM timed),
hourly AS (SELECT city, obs_hour, avg(temperature_c) AS temp_c, count(*) AS readings FROM readings GROUP BY ALL),

-- Settings files with their status, and the cities of each; of a key written twice the last counts.
settings AS (
    SELECT * EXCLUDE (content),
        CASE
            WHEN content IS NULL THEN 'missing_file'
            WHEN json_type(value) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
            WHEN json_type(value, '$.api_key') = 'VARCHAR' AND (value ->> '$.api_key') <> ''
                AND len(json_keys(value, '$.cities')) > 0 THEN 'ok'
            ELSE 'missing_values'
        END AS status
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS value FROM settings_files)
),
configured AS (
    SELECT settings_id, collector_id, entry.key AS city_key, arg_max_null(entry.value ->> '$', entry.id) AS coords
    FROM (SELECT * FROM settings WHERE json_type(value, '$.cities') = 'OBJECT') AS file,
        json_each(file.value, '$.cities') AS entry
    GROUP BY ALL
),

-- Each attempt at a phase once.
attempts AS (SELECT DISTINCT *, phase = 'load' AND status = 'success' AS loaded FROM run_audit),

-- The great-circle distance in whole metres between places less than a degree of latitude apart.
distances AS (
    SELECT a.city, b.city AS other,
        round(2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        )))) AS metres
    FROM places AS a
    JOIN places AS b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1 AND a.city <> b.city
    WHERE a.lon IS NOT NULL AND b.lon IS NOT NULL
)
