WITH accepted AS (
    SELECT *, sqrt(x * x + y * y + z * z) AS magnitude
    FROM @positioned_readings ANTI JOIN @dead_letters USING (partition_id, sequence_number)
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY arrival_time DESC NULLS LAST, creation_time, device, reading_index, model, user_name, gt, x, y, z,
                 country, city, postal_code, state_province
    ) = 1
)
SELECT creation_time::DATE AS creation_date, model, gt, count(*) AS row_count, count(DISTINCT device) AS devices,
       avg(magnitude) FILTER (isfinite(magnitude)) AS mean_magnitude
FROM accepted
GROUP BY ALL
