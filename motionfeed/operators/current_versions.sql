-- The latest arrival of each id in "versions".
SELECT * FROM versions
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY arrival_time DESC NULLS LAST, creation_time, device, reading_index, model, user_name,
             gt, x, y, z, id, country, city, postal_code, state_province
) = 1
