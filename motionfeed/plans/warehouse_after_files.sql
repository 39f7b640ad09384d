-- Holds as long as no line gives a numeric field as text, which would null that field in all rows.
WITH json_records AS (
    SELECT CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END AS doc
    FROM geo_lines
    WHERE NOT regexp_full_match(line_text, '[ \t\r\n]*')
)
SELECT arrival_time, creation_time, device, reading_index, model, user_name, gt, x, y, z,
       id, country, city, postal_code, state_province
FROM @flattened_documents
