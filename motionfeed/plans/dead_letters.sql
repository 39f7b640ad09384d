SELECT * FROM (
    SELECT partition_id, sequence_number, enqueued_time,
           CASE WHEN body IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
                WHEN text IS NULL THEN 'not_utf8'
                WHEN doc IS NULL THEN 'malformed'
                WHEN (arrival_ms IS NULL AND json_type(doc, '$.Arrival_Time') <> 'NULL')
                  OR (creation_ns IS NULL AND json_type(doc, '$.Creation_Time') <> 'NULL')
                  OR (reading_index IS NULL AND json_type(doc, '$.Index') <> 'NULL')
                  OR (x IS NULL AND json_type(doc, '$.x') <> 'NULL')
                  OR (y IS NULL AND json_type(doc, '$.y') <> 'NULL')
                  OR (z IS NULL AND json_type(doc, '$.z') <> 'NULL')
                  OR json_type(doc, '$.geolocation') NOT IN ('NULL', 'OBJECT') THEN 'wrong_type'
                WHEN id IS NULL OR device IS NULL OR creation_ns IS NULL THEN 'incomplete'
           END AS reason,
           octet_length(body) AS body_bytes
    FROM @parsed_messages
)
WHERE reason IS NOT NULL
