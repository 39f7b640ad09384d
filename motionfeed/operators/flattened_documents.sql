-- The flat columns of the JSON objects in the column doc of "json_records".
SELECT *,
       CASE WHEN json_type(doc, '$.Arrival_Time') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.Arrival_Time' AS BIGINT) END AS arrival_ms,
       CASE WHEN json_type(doc, '$.Creation_Time') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.Creation_Time' AS BIGINT) END AS creation_ns,
       CASE WHEN arrival_ms // 1000 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(arrival_ms // 1000 * 1000000) END AS arrival_time,
       make_timestamp(CAST(trunc(CAST(creation_ns AS DOUBLE) / 1e9 * 1e6) AS BIGINT)) AS creation_time,
       doc ->> '$.Device' AS device,
       CASE WHEN json_type(doc, '$.Index') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.Index' AS BIGINT) END AS reading_index,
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
            THEN TRY_CAST(doc ->> '$.z' AS DOUBLE) END AS z,
       doc ->> '$.id' AS id,
       doc ->> '$.geolocation.country' AS country,
       doc ->> '$.geolocation.city' AS city,
       doc ->> '$.geolocation.PostalCode' AS postal_code,
       doc ->> '$.geolocation.StateProvince' AS state_province
FROM json_records
