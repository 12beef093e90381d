WITH split AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(n, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(n AS DOUBLE) END
            FOR n IN string_split(coords, ',')
        ] AS parts,
        len(parts) = 2 AND abs(parts[1]) <= 90 AND abs(parts[2]) <= 180 AS on_globe
    FROM configured
)
SELECT settings_id, city_key, collector_id, coords, if(on_globe, parts[1], NULL) AS lat,
    if(on_globe, parts[2], NULL) AS lon
FROM split
