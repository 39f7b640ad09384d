SELECT *, CASE WHEN arrival_time >= TIMESTAMP '2025-03-17' THEN 'follow' ELSE 'replay' END AS phase
FROM readings
