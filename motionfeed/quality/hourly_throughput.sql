WITH seconds AS (
    SELECT partition_id, time_bucket(INTERVAL 1 SECOND, enqueued_time) AS second_start,
           count(*) AS n, coalesce(sum(octet_length(body)), 0) AS bytes
    FROM topic_messages
    GROUP BY ALL
),
hours AS (
    SELECT partition_id, date_trunc('hour', second_start) AS hour_start, CAST(sum(n) AS BIGINT) AS messages,
           CAST(sum(bytes) AS BIGINT) AS body_bytes, max(n) AS peak_per_second
    FROM seconds
    GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY hour_start) AS hour_share FROM hours
