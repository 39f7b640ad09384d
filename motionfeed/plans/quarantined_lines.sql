SELECT * FROM (
    SELECT file_name, line_no,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN (recorded_at IS NULL AND json_type(doc, '$.Recorded_At') <> 'NULL')
                  OR (user_id IS NULL AND json_type(doc, '$.Index') <> 'NULL')
                  OR (x IS NULL AND json_type(doc, '$.x') <> 'NULL')
                  OR (y IS NULL AND json_type(doc, '$.y') <> 'NULL')
                  OR (z IS NULL AND json_type(doc, '$.z') <> 'NULL') THEN 'wrong_type'
           END AS reason,
           line_text AS corrupt_record
    FROM @parsed_sensor_lines
    WHERE NOT blank
)
WHERE reason IS NOT NULL
