-- Shared CTEs: every account event with the user logged in on its session after it.
-- @include _logins
, ev AS (SELECT DISTINCT seq, ts, session_id, action FROM account_events),
ch AS (SELECT seq, user_id AS u FROM acc UNION ALL SELECT seq, uid FROM lg WHERE success),
marked AS (SELECT ev.*, CASE WHEN ch.seq IS NOT NULL THEN ch.u END AS u,
                  ch.seq IS NOT NULL OR ev.action = 'logout' AS changes
           FROM ev LEFT JOIN ch ON ev.seq = ch.seq),
grp AS (SELECT *, SUM(CASE WHEN changes THEN 1 ELSE 0 END)
                    OVER (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
        FROM marked),
att AS (SELECT seq, ts, session_id, action,
               MAX(u) OVER (PARTITION BY session_id, g) AS user_id FROM grp)
