SELECT typed.*, copies
FROM (
    SELECT typed, count(*) AS copies
    FROM checked
    WHERE valid AND NOT bad_timestamps AND NOT bad_datatypes
    GROUP BY typed
)
