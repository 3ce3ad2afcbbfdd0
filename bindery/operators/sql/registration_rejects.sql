-- @include _registrations
SELECT seq, session_id, email, 'missing_fields' AS reason FROM r
WHERE NOT COALESCE(name <> '' AND email <> '' AND credential <> '', FALSE)
UNION ALL
SELECT seq, session_id, email, 'duplicate_email' AS reason FROM dup
