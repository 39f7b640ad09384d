WITH delays AS (
    SELECT device, epoch_us(arrival_time) - epoch_us(creation_time) AS delay
    FROM (SELECT DISTINCT device, arrival_time, creation_time FROM readings)
    WHERE device IS NOT NULL AND delay IS NOT NULL
),
medians AS (SELECT device, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS middle FROM delays GROUP BY device)
SELECT device, count(*) AS samples, middle AS median_lag_us,
       CASE WHEN middle < -60000000 THEN 'fast' WHEN middle > 60000000 THEN 'slow' ELSE 'ok' END AS clock_state,
       count(*) FILTER (abs(delay - middle) > 3600000000) AS stray_samples
FROM delays JOIN medians USING (device)
GROUP BY device, middle
