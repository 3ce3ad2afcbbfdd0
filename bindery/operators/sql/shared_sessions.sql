-- @include _attributed
SELECT session_id, COUNT(*) AS users, LIST_SORT(LIST(user_id)) AS user_ids
FROM (SELECT DISTINCT session_id, user_id FROM att WHERE user_id IS NOT NULL) x
GROUP BY session_id HAVING COUNT(*) >= 2
