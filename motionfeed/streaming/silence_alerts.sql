SELECT device, enqueued_time AS last_heard, enqueued_time + INTERVAL 24 HOUR AS alert_at,
       lead(enqueued_time) OVER (PARTITION BY device ORDER BY enqueued_time) AS resumed_at
FROM (SELECT DISTINCT device, enqueued_time FROM @parsed_messages WHERE device IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(enqueued_time) FROM topic_messages)) > alert_at
