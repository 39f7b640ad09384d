SELECT arrival_time, creation_time, device, reading_index, model, user_name, gt, x, y, z,
       id, country, city, postal_code, state_province
FROM @parsed_messages
