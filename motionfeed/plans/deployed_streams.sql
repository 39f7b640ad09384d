SELECT 'files' AS stream_name, device, count(*) AS row_count, max(recorded_at) AS last_measured, count(*) AS preview_rows
FROM @clean_sensor_readings GROUP BY device
UNION ALL
SELECT 'loader', device, count(*), max(creation_time), count(*) FROM @parsed_messages GROUP BY device
UNION ALL
SELECT 'catchup', device, count(*), max(creation_time), NULL
FROM @parsed_messages WHERE enqueued_time >= '2025-04-03 12:00' GROUP BY device
