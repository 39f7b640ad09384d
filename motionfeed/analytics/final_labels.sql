SELECT device, creation_time, gt
FROM readings
WHERE device IS NOT NULL AND creation_time IS NOT NULL AND gt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device, creation_time ORDER BY arrival_time DESC NULLS LAST, gt) = 1
