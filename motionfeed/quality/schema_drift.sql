WITH objects AS (
    SELECT enqueued_time, '' AS prefix, doc FROM @parsed_messages
    UNION ALL
    SELECT enqueued_time, 'geolocation.', doc ->> '$.geolocation'
    FROM @parsed_messages
    WHERE json_type(doc, '$.geolocation') = 'OBJECT'
),
fields AS (
    SELECT enqueued_time,
           prefix || key AS field_path,
           CASE json_type(doc, '/' || key)
                WHEN 'BIGINT' THEN 'integer'
                WHEN 'UBIGINT' THEN if(TRY_CAST(doc ->> ('/' || key) AS BIGINT) IS NULL, 'number', 'integer')
                WHEN 'DOUBLE' THEN 'number'
                WHEN 'VARCHAR' THEN 'string'
                ELSE lower(json_type(doc, '/' || key))
           END AS json_type
    FROM (SELECT *, unnest(json_keys(doc)) AS key FROM objects)
),
declared AS (
    SELECT *,
           CASE WHEN field_path IN ('Arrival_Time', 'Creation_Time', 'Index') THEN json_type = 'integer'
                WHEN field_path IN ('x', 'y', 'z') THEN json_type IN ('integer', 'number')
                WHEN field_path = 'geolocation' THEN json_type = 'object'
                WHEN field_path IN ('Device', 'Model', 'User', 'gt', 'id', 'geolocation.PostalCode',
                                    'geolocation.StateProvince', 'geolocation.city', 'geolocation.country')
                     THEN json_type = 'string'
           END AS fits
    FROM fields
)
SELECT field_path, json_type,
       CASE WHEN fits IS NULL THEN 'undeclared'
            WHEN fits OR json_type = 'null' THEN 'ok'
            ELSE 'wrong_type'
       END AS status,
       count(*) AS messages, min(enqueued_time) AS first_seen, max(enqueued_time) AS last_seen
FROM declared
GROUP BY ALL
