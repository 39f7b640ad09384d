SELECT device, creation_time, user_name, gt, x, y, z, country, city, count(*) OVER (PARTITION BY device) AS messages
FROM @parsed_messages
WHERE device IS NOT NULL AND creation_time <= enqueued_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (
    PARTITION BY device ORDER BY creation_time DESC, enqueued_time DESC, partition_id DESC, sequence_number DESC
) = 1
