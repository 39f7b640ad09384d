-- Every sensor line, with its JSON object as doc (null if it is none) and its cleaned columns.
SELECT *,
       CASE json_type(doc, '$.Recorded_At')
            WHEN 'VARCHAR' THEN TRY_CAST(doc ->> '$.Recorded_At' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN 'UBIGINT' THEN make_timestamp(TRY_CAST(doc ->> '$.Recorded_At' AS BIGINT) * 1000000)
            WHEN 'BIGINT' THEN make_timestamp(TRY_CAST(doc ->> '$.Recorded_At' AS BIGINT) * 1000000)
       END AS recorded_at,
       doc ->> '$.Device' AS device,
       CASE WHEN json_type(doc, '$.Index') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.Index' AS BIGINT) END AS user_id,
       doc ->> '$.Model' AS model,
       doc ->> '$.User' AS user_name,
       doc ->> '$.gt' AS gt,
       CASE WHEN json_type(doc, '$.x') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR (doc ->> '$.x') IN ('NaN', 'Infinity', '-Infinity')
            THEN TRY_CAST(doc ->> '$.x' AS DOUBLE) END AS x,
       CASE WHEN json_type(doc, '$.y') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR (doc ->> '$.y') IN ('NaN', 'Infinity', '-Infinity')
            THEN TRY_CAST(doc ->> '$.y' AS DOUBLE) END AS y,
       CASE WHEN json_type(doc, '$.z') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR (doc ->> '$.z') IN ('NaN', 'Infinity', '-Infinity')
            THEN TRY_CAST(doc ->> '$.z' AS DOUBLE) END AS z
FROM (
    SELECT *,
           regexp_full_match(line_text, '[ \t\r\n]*') AS blank,
           CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END AS doc
    FROM sensor_lines
)
