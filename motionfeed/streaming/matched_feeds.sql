SELECT l.file_name, l.line_no, l.device, l.user_id AS reading_index, l.recorded_at,
       m.partition_id, m.sequence_number, m.id
FROM @parsed_sensor_lines l
LEFT JOIN @parsed_messages m
  ON m.device = l.device AND m.reading_index = l.user_id
 AND m.creation_time BETWEEN l.recorded_at - INTERVAL 1 SECOND AND l.recorded_at + INTERVAL 1 SECOND
 AND m.enqueued_time BETWEEN l.landed_at - INTERVAL 72 HOUR AND l.landed_at + INTERVAL 72 HOUR
WHERE l.device IS NOT NULL AND l.user_id IS NOT NULL AND l.recorded_at IS NOT NULL
