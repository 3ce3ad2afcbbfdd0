-- Payments applied alone: each user's first payment is accepted if the cart holds a catalog line.
WITH heads AS (SELECT user_id, MIN(cart_id) AS cart_id FROM carts WHERE user_id IS NOT NULL
               GROUP BY user_id),
lines AS (SELECT h.user_id, ci.book_id FROM cart_items ci JOIN heads h ON ci.cart_id = h.cart_id
          GROUP BY h.user_id, ci.book_id),
counts AS (SELECT user_id, COUNT(*) AS n FROM lines GROUP BY user_id),
payable AS (SELECT DISTINCT l.user_id FROM lines l JOIN books b ON l.book_id = b.book_id),
p AS (SELECT DISTINCT seq, user_id FROM cart_commands WHERE action = 'pay' AND user_id IS NOT NULL),
firsts AS (SELECT user_id, MIN(seq) AS seq FROM p GROUP BY user_id),
ok AS (SELECT f.seq, COALESCE(c.n, 0) AS n FROM firsts f JOIN payable y ON f.user_id = y.user_id
       LEFT JOIN counts c ON f.user_id = c.user_id)
SELECT p.seq, p.user_id, ok.seq IS NOT NULL AS accepted,
       CASE WHEN ok.seq IS NULL THEN 'empty_cart' END AS reason,
       CAST(COALESCE(ok.n, 0) AS BIGINT) AS lines_cleared
FROM p LEFT JOIN ok ON p.seq = ok.seq
