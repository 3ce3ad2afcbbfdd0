-- @include _quantities
, added AS (SELECT q.user_id, q.book_id, SUM(q.amount) AS added FROM q
            JOIN books b ON q.book_id = b.book_id
            WHERE q.action = 'add' AND q.user_id IS NOT NULL AND q.book_id > 0 AND q.op = 'add'
            GROUP BY q.user_id, q.book_id)
SELECT a.user_id, a.book_id, l.quantity AS old_quantity, a.added,
       COALESCE(l.quantity, 0) + a.added AS quantity
FROM added a LEFT JOIN lines l ON a.user_id = l.user_id AND a.book_id = l.book_id
