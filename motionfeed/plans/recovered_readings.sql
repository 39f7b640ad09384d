SELECT partition_id, sequence_number, CASE WHEN sequence_number <= cut THEN 1 ELSE 2 END AS run_no,
       readings.* EXCLUDE (partition_id, sequence_number)
FROM @positioned_readings AS readings
LEFT JOIN (
    SELECT partition_id, max(sequence_number) AS cut FROM topic_messages WHERE enqueued_time < '2025-04-03' GROUP BY ALL
) USING (partition_id)
