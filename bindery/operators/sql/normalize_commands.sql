-- @include _quantities
SELECT seq, action, qty_raw, op, amount FROM q
