WITH kept AS (
    SELECT *, [country, state_province, city, postal_code] AS place
    FROM readings
    WHERE device IS NOT NULL AND creation_time IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device, creation_time ORDER BY country, state_province, city, postal_code
    ) = 1
),
marked AS (
    SELECT *, place IS NOT DISTINCT FROM lag(place) OVER w AS goes_on
    FROM kept
    WINDOW w AS (PARTITION BY device ORDER BY creation_time)
),
numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY device ORDER BY creation_time) AS run
    FROM marked
)
SELECT device, min(creation_time) AS valid_from,
       lead(min(creation_time)) OVER (PARTITION BY device ORDER BY run) AS valid_to,
       country, state_province, city, postal_code, count(*) AS samples
FROM numbered
GROUP BY device, run, country, state_province, city, postal_code
