WITH models AS (
    SELECT model, count(*) AS n, list(delay ORDER BY delay) AS delays, count(*) FILTER (delay > 60000000) AS slow
    FROM (SELECT model, epoch_us(arrival_time) - epoch_us(creation_time) AS delay FROM readings)
    WHERE delay IS NOT NULL
    GROUP BY model
)
SELECT model, n AS row_count,
       delays[(50 * n + 99) // 100] AS p50_us,
       delays[(95 * n + 99) // 100] AS p95_us,
       delays[(99 * n + 99) // 100] AS p99_us,
       slow AS over_one_minute
FROM models
