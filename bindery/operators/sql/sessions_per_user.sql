-- @include _attributed
SELECT user_id, COUNT(DISTINCT session_id) AS sessions, COUNT(*) AS events,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM att WHERE user_id IS NOT NULL GROUP BY user_id
