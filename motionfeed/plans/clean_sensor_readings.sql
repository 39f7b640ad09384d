SELECT recorded_at, device, user_id, model, user_name, gt, x, y, z
FROM @parsed_sensor_lines
WHERE NOT blank
