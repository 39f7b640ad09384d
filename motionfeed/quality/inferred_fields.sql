-- Follows objects one level down, which is as deep as the located files nest.
WITH lines AS (
    SELECT CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text ELSE '{"_corrupt_record":""}' END AS doc
    FROM geo_lines
    WHERE NOT regexp_full_match(line_text, '[ \t\r\n]*')
),
top AS (
    SELECT key, json_type(doc, '/' || key) AS kind, doc -> ('/' || key) AS value
    FROM (SELECT doc, unnest(json_keys(doc)) AS key FROM lines)
),
fields AS (
    SELECT key AS field_path, kind FROM top
    UNION ALL
    SELECT key || '.' || child, json_type(value, '/' || child)
    FROM (SELECT *, unnest(json_keys(value)) AS child FROM top)
    WHERE key NOT IN (SELECT key FROM top WHERE kind NOT IN ('NULL', 'OBJECT'))
)
SELECT field_path,
       CASE WHEN bool_and(kind = 'NULL') THEN 'string'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
            WHEN bool_and(kind IN ('NULL', 'OBJECT')) THEN 'struct'
            WHEN bool_and(kind IN ('NULL', 'ARRAY')) THEN 'array'
            ELSE 'string'
       END AS data_type,
       count(*) FILTER (kind <> 'NULL') AS filled_lines
FROM fields
GROUP BY field_path
