SELECT l.file_name, l.line_no, l.device, l.recorded_at, m.creation_time AS fix_time, m.country, m.city
FROM (SELECT file_name, line_no, device, recorded_at FROM @parsed_sensor_lines WHERE NOT blank) l
LEFT JOIN (SELECT * FROM @parsed_messages WHERE country IS NOT NULL) m
  ON m.device = l.device AND m.creation_time BETWEEN l.recorded_at - INTERVAL 24 HOUR AND l.recorded_at
QUALIFY row_number() OVER (
    PARTITION BY l.file_name, l.line_no
    ORDER BY m.creation_time DESC, m.enqueued_time DESC, m.partition_id DESC, m.sequence_number DESC
) = 1
