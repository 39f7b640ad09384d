SELECT CAST(row_number() OVER latest_first AS INTEGER) AS row_no, *
FROM readings
WINDOW latest_first AS (
    ORDER BY arrival_time DESC NULLS LAST, creation_time, device, reading_index, model, user_name,
             gt, x, y, z, id, country, city, postal_code, state_province
)
QUALIFY row_no <= 20
