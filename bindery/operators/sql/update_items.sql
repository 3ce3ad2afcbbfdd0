-- @include _quantities
, u AS (SELECT user_id, book_id, BOOL_OR(op = 'delete') AS deleted,
               ARG_MAX(amount, CASE WHEN op = 'set' THEN seq END) AS last_set
        FROM q WHERE action = 'update' AND user_id IS NOT NULL AND book_id IS NOT NULL
             AND op IN ('set', 'delete')
        GROUP BY user_id, book_id)
SELECT l.user_id, l.book_id, l.quantity AS old_quantity,
       CASE WHEN u.deleted THEN NULL ELSE u.last_set END AS new_quantity
FROM lines l JOIN u ON l.user_id = u.user_id AND l.book_id = u.book_id
