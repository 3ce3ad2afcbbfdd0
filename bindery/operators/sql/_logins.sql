-- Shared CTEs: every login attempt matched to an account.
-- @include _registrations
, l AS (SELECT DISTINCT seq, ts, session_id, email, credential FROM account_events WHERE action = 'login'),
st AS (SELECT * FROM (SELECT user_id, credential, COALESCE(NULLIF(role, ''), 'buyer') AS role,
                             LOWER(email) AS k,
                             ROW_NUMBER() OVER (PARTITION BY LOWER(email) ORDER BY user_id) AS rn
                      FROM users WHERE email IS NOT NULL) x WHERE rn = 1),
m AS (SELECT l.seq, l.ts, l.session_id, l.email, l.credential AS posted,
             COALESCE(st.user_id, CASE WHEN acc.seq < l.seq THEN acc.user_id END) AS uid,
             CASE WHEN st.user_id IS NOT NULL THEN st.credential
                  WHEN acc.seq < l.seq THEN acc.credential END AS tok,
             CASE WHEN st.user_id IS NOT NULL THEN st.role ELSE 'buyer' END AS role
      FROM l LEFT JOIN st ON LOWER(l.email) = st.k LEFT JOIN acc ON LOWER(l.email) = acc.k),
lg AS (SELECT seq, ts, session_id, email, COALESCE(uid IS NOT NULL AND posted IS NOT NULL AND posted = tok, FALSE) AS success,
              uid, role FROM m)
