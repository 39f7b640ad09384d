SELECT CASE WHEN arrival_ms BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(arrival_ms * 1000) END AS arrival_time,
       make_timestamp(creation_ns // 1000) AS creation_time,
       device, reading_index, model, user_name, gt, x, y, z, id,
       geolocation.country, geolocation.city, geolocation.postal_code, geolocation.state_province
FROM archived_readings
