-- Stored emails shared, apart from case, by several accounts.
SELECT LOWER(email) AS email_key, LIST_SORT(LIST(user_id)) AS user_ids, MIN(user_id) AS keeper
FROM users WHERE email IS NOT NULL GROUP BY LOWER(email) HAVING COUNT(*) >= 2
