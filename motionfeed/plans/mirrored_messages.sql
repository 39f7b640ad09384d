SELECT partition_id, sequence_number, byte_offset, enqueued_time, sha256(body) AS body_sha256, id, creation_time
FROM topic_messages JOIN @positioned_readings USING (partition_id, sequence_number)
