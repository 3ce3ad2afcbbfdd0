-- Distinct commands, users and anonymous commands per UTC hour and action.
SELECT TO_TIMESTAMP(FLOOR(EPOCH(ts) / 3600) * 3600) AS window_start, action,
       COUNT(*) AS commands, COUNT(DISTINCT user_id) AS users,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS anonymous
FROM (SELECT DISTINCT seq, ts, user_id, action FROM cart_commands) c
GROUP BY 1, action
