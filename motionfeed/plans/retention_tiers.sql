SELECT CASE WHEN arrival_time < '2025-03-17' THEN 'summary' ELSE 'detail' END AS tier,
       device, date_trunc('hour', creation_time) AS hour_start, gt, count(*) AS row_count,
       avg(magnitude) AS mean_magnitude, max(magnitude) AS max_magnitude
FROM @measured_readings
GROUP BY ALL
