SELECT * FROM @measured_readings
WHERE device IS NOT NULL AND creation_time IS NOT NULL AND magnitude IS NOT NULL
