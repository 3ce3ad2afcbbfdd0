-- @include _logins
SELECT seq, session_id, success, CASE WHEN success THEN uid END AS user_id,
       CASE WHEN success THEN role END AS role
FROM lg
