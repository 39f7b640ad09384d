-- The exact numbers that the stored device sketches estimate.
WITH seen AS (
    SELECT DISTINCT CAST(arrival_time AS DATE) AS day, device
    FROM readings
    WHERE arrival_time IS NOT NULL AND device IS NOT NULL
)
SELECT day AS arrival_date, count(*) AS daily_devices,
       (SELECT count(DISTINCT device) FROM seen week WHERE week.day BETWEEN seen.day - 6 AND seen.day) AS weekly_devices
FROM seen
GROUP BY day
