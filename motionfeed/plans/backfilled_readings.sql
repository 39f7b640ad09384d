WITH versions AS (
    SELECT CASE WHEN arrival_ms // 1000 BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(arrival_ms // 1000 * 1000000) END AS arrival_time,
           make_timestamp(CAST(trunc(CAST(creation_ns AS DOUBLE) / 1e9 * 1e6) AS BIGINT)) AS creation_time,
           device, reading_index, model, user_name, gt, x, y, z, id,
           geolocation.country, geolocation.city, geolocation.postal_code, geolocation.state_province
    FROM archived_readings
    WHERE id NOT IN (SELECT id FROM readings WHERE id IS NOT NULL)
)
SELECT * FROM @current_versions
