WITH kept AS (SELECT * FROM readings WHERE device IS NOT NULL AND creation_time IS NOT NULL),
marked AS (
    SELECT *, creation_time <= lag(creation_time) OVER w + INTERVAL 30 SECOND AS goes_on
    FROM kept
    WINDOW w AS (PARTITION BY device ORDER BY creation_time)
),
numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY device ORDER BY creation_time) AS run
    FROM marked
)
SELECT device, min(creation_time) AS session_start, max(creation_time) AS session_end,
       count(*) AS samples, count(DISTINCT gt) AS activities
FROM numbered
GROUP BY device, run
