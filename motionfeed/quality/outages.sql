WITH pauses AS (
    SELECT enqueued_time AS outage_start, lead(enqueued_time) OVER (ORDER BY enqueued_time) AS outage_end
    FROM topic_messages
    QUALIFY outage_end > outage_start + INTERVAL 5 MINUTE
)
SELECT outage_start, outage_end, count(*) AS held_messages, count(DISTINCT device) AS held_devices,
       max(enqueued_time) AS cleared_at
FROM pauses JOIN @parsed_messages
  ON arrival_time BETWEEN outage_start AND outage_end - INTERVAL 1 MINUTE AND enqueued_time >= outage_end
GROUP BY ALL
