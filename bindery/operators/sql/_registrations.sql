-- Shared CTEs: accepted registrations and refusals, in seq order.
WITH r AS (SELECT DISTINCT seq, ts, session_id, name, email, credential FROM account_events
           WHERE action = 'register'),
v AS (SELECT *, LOWER(email) AS k FROM r
      WHERE COALESCE(name <> '' AND email <> '' AND credential <> '', FALSE)),
f AS (SELECT k, MIN(seq) AS first_seq FROM v GROUP BY k),
s AS (SELECT DISTINCT LOWER(email) AS k FROM users WHERE email IS NOT NULL),
acc AS (SELECT (SELECT MAX(user_id) FROM users) + ROW_NUMBER() OVER (ORDER BY v.seq) AS user_id,
               v.name AS username, v.k AS email, v.k, v.credential, 'buyer' AS role, v.seq
        FROM v JOIN f ON v.k = f.k AND v.seq = f.first_seq WHERE v.k NOT IN (SELECT k FROM s)),
dup AS (SELECT v.seq, v.session_id, v.email, v.k AS email_key,
               CASE WHEN s.k IS NOT NULL THEN 'users' ELSE 'log' END AS taken_by,
               CASE WHEN s.k IS NULL THEN f.first_seq END AS first_seq
        FROM v JOIN f ON v.k = f.k LEFT JOIN s ON v.k = s.k
        WHERE s.k IS NOT NULL OR v.seq <> f.first_seq)
