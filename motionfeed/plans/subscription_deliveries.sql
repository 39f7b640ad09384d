WITH delivered AS (
    SELECT s.subscription_name, m.*
    FROM start_positions s
    JOIN topic_messages m
      ON CASE WHEN regexp_full_match(s.start_offset, '-?[0-9]+')
                   THEN m.byte_offset - TRY_CAST(s.start_offset AS HUGEINT)
              WHEN s.enqueued_time IS NOT NULL THEN epoch_us(m.enqueued_time) - epoch_us(s.enqueued_time)
              WHEN s.seq_no IS NOT NULL THEN m.sequence_number - s.seq_no
              ELSE 1
         END >= CASE WHEN s.is_inclusive = false THEN 1 ELSE 0 END
),
subscribed AS (
    SELECT subscription_name, unnest((SELECT list(DISTINCT partition_id) FROM topic_messages)) AS partition_id
    FROM start_positions
)
SELECT subscription_name, partition_id,
       count(sequence_number) AS messages,
       CAST(coalesce(sum(octet_length(body)), 0) AS BIGINT) AS body_bytes,
       min(sequence_number) AS first_sequence,
       max(sequence_number) AS last_sequence
FROM subscribed LEFT JOIN delivered USING (subscription_name, partition_id)
GROUP BY ALL
