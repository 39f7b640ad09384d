WITH kept AS (
    SELECT device, creation_time, x, y, z
    FROM readings
    WHERE device IS NOT NULL AND creation_time IS NOT NULL AND isfinite(x) AND isfinite(y) AND isfinite(z)
    QUALIFY row_number() OVER (PARTITION BY device, creation_time ORDER BY x, y, z) = 1
),
marked AS (
    SELECT *, creation_time <= lag(creation_time) OVER w + INTERVAL 30 SECOND
              AND [x, y, z] = lag([x, y, z]) OVER w AS goes_on
    FROM kept
    WINDOW w AS (PARTITION BY device ORDER BY creation_time)
),
numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY device ORDER BY creation_time) AS run
    FROM marked
)
SELECT device, min(creation_time) AS run_start, max(creation_time) AS run_end, count(*) AS samples, x, y, z
FROM numbered
GROUP BY device, run, x, y, z
HAVING count(*) >= 5
