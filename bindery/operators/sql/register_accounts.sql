-- @include _registrations
SELECT user_id, username, email, role, seq FROM acc
