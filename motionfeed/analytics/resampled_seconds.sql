WITH observed AS (
    SELECT device, time_bucket(INTERVAL 1 SECOND, creation_time) AS second_start,
           count(*) AS samples, avg(magnitude) AS magnitude
    FROM (SELECT DISTINCT device, creation_time, x, y, z, magnitude FROM @motion_samples)
    GROUP BY ALL
),
gaps AS (
    SELECT *, date_diff('second', second_start, lead(second_start) OVER w) AS gap,
           lead(magnitude) OVER w - magnitude AS rise
    FROM observed
    WINDOW w AS (PARTITION BY device ORDER BY second_start)
)
SELECT * FROM observed
UNION ALL
SELECT device, second_start + to_seconds(step), 0, magnitude + rise * step / gap
FROM (SELECT *, unnest(range(1, gap)) AS step FROM gaps WHERE gap <= 10)
