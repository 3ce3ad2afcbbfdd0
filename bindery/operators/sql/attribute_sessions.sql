-- @include _attributed
SELECT seq, session_id, action, user_id FROM att
