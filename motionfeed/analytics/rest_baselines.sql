WITH RECURSIVE passes(pass, device, magnitude) AS (
    SELECT 0, device, magnitude
    FROM @measured_readings
    WHERE device IS NOT NULL AND gt IN ('sitting', 'standing') AND magnitude IS NOT NULL
    UNION ALL
    SELECT pass + 1, device, magnitude
    FROM passes
    WHERE pass < 10
    WINDOW w AS (PARTITION BY device)
    QUALIFY abs(magnitude - avg(magnitude) OVER w) <= 3 * stddev_pop(magnitude) OVER w + 0.001
),
states AS (
    SELECT device, pass, count(*) AS n, avg(magnitude) AS mean, stddev_pop(magnitude) AS std
    FROM passes
    GROUP BY ALL
)
SELECT device, max(n) AS samples, min(n) AS kept, CAST(count(DISTINCT n) - 1 AS INTEGER) AS rounds,
       arg_max(mean, pass) AS rest_mean, arg_max(std, pass) AS rest_std, rest_mean / 9.81 AS gain
FROM states
GROUP BY device
