WITH RECURSIVE uses AS (SELECT DISTINCT user_name, device FROM readings WHERE user_name IS NOT NULL),
reached(user_name, other) AS (
    SELECT user_name, user_name FROM uses
    UNION
    SELECT reached.user_name, b.user_name
    FROM reached JOIN uses a ON a.user_name = reached.other JOIN uses b ON b.device = a.device
)
SELECT reached.user_name, min(other) AS group_name,
       count(DISTINCT other) AS group_users, count(DISTINCT device) AS group_devices
FROM reached JOIN uses ON uses.user_name = reached.other
GROUP BY reached.user_name
