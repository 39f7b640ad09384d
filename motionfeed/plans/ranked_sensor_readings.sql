SELECT rank() OVER (ORDER BY recorded_at DESC NULLS LAST) AS time_rank, *
FROM @clean_sensor_readings
ORDER BY time_rank
