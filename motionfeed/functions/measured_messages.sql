SELECT *,
       CASE WHEN isfinite(sqrt(x * x + y * y + z * z)) THEN sqrt(x * x + y * y + z * z) END AS magnitude
FROM @parsed_messages
