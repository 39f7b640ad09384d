-- Every message, with its JSON object as doc (null if it is none) and its flat columns.
WITH json_records AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc
    FROM (SELECT *, try(decode(body)) AS text FROM topic_messages)
)
SELECT * FROM @flattened_documents
