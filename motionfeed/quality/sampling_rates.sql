WITH steps AS (
    SELECT device, epoch_us(creation_time) - lag(epoch_us(creation_time)) OVER w AS step
    FROM readings
    WHERE device IS NOT NULL
    WINDOW w AS (PARTITION BY device ORDER BY creation_time)
    QUALIFY step BETWEEN 1 AND 30000000
),
devices AS (SELECT device, count(*) AS n, list(step ORDER BY step) AS steps FROM steps GROUP BY device)
SELECT device, n AS intervals, steps[(50 * n + 99) // 100] AS median_interval_us,
       steps[(75 * n + 99) // 100] - steps[(25 * n + 99) // 100] AS jitter_us,
       1e6 / median_interval_us AS rate_hz
FROM devices
