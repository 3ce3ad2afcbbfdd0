-- @include _registrations
SELECT seq, email_key, taken_by, first_seq FROM dup
