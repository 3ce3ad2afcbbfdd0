-- The stored account (lowest id per lower-cased email) each posted email resolves to.
WITH p AS (SELECT DISTINCT seq, email FROM account_events WHERE action IN ('login', 'register')),
s AS (SELECT * FROM (SELECT *, LOWER(email) AS k,
                            ROW_NUMBER() OVER (PARTITION BY LOWER(email) ORDER BY user_id) AS rn
                     FROM users WHERE email IS NOT NULL) x WHERE rn = 1)
SELECT p.seq, p.email, s.user_id IS NOT NULL AS found, s.user_id, s.username,
       s.email AS stored_email, s.role
FROM p LEFT JOIN s ON LOWER(p.email) = s.k
