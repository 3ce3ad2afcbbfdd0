-- @include _logins
SELECT LOWER(email) AS email_key, COUNT(*) FILTER (WHERE NOT success) AS failures,
       COUNT(*) FILTER (WHERE success) AS successes, COUNT(DISTINCT session_id) AS sessions,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM lg GROUP BY LOWER(email)
