SELECT partition_id,
       sequence_number + 1 AS first_missing,
       lead(sequence_number) OVER w - 1 AS last_missing,
       lead(sequence_number) OVER w - sequence_number - 1 AS missing_messages,
       enqueued_time AS enqueued_before,
       lead(enqueued_time) OVER w AS enqueued_after
FROM topic_messages
WINDOW w AS (PARTITION BY partition_id ORDER BY sequence_number)
QUALIFY missing_messages > 0
