WITH RECURSIVE knocks AS (
    SELECT partition_id, sequence_number, device, enqueued_time, magnitude,
           row_number() OVER (PARTITION BY device ORDER BY enqueued_time, partition_id, sequence_number) AS n,
           count(*) OVER (
               PARTITION BY device ORDER BY enqueued_time
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 10 SECOND FOLLOWING
           ) AS quiet_through
    FROM @measured_messages
    WHERE device IS NOT NULL AND magnitude >= 25
),
alerts AS (
    SELECT * FROM knocks WHERE n = 1
    UNION ALL
    SELECT knocks.* FROM alerts JOIN knocks ON knocks.device = alerts.device AND knocks.n = alerts.quiet_through + 1
)
SELECT * EXCLUDE (n, quiet_through), quiet_through - n AS held_back FROM alerts
