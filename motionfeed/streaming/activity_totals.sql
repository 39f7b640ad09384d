SELECT model, gt, count(*) AS row_count,
       avg(magnitude) FILTER (isfinite(magnitude)) AS mean_magnitude, max(recorded_at) AS last_recorded
FROM (SELECT *, sqrt(x * x + y * y + z * z) AS magnitude FROM @clean_sensor_readings)
GROUP BY model, gt
