SELECT recorded_at, device, user_id, model, user_name, gt, x, y, z,
       CASE WHEN landed_at < TIMESTAMP '2025-04-04' THEN 1 ELSE 2 END AS run_no
FROM @parsed_sensor_lines
WHERE NOT blank
