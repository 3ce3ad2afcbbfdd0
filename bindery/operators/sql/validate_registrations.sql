-- Registration forms checked for a name, an email and a token.
SELECT seq, valid, CASE WHEN valid THEN NULL ELSE 'missing_fields' END AS reason
FROM (SELECT DISTINCT seq,
             COALESCE(name <> '' AND email <> '' AND credential <> '', FALSE) AS valid
      FROM account_events WHERE action = 'register') r
