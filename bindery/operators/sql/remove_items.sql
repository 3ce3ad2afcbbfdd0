-- Start lines named by at least one logged-in remove.
WITH heads AS (SELECT user_id, MIN(cart_id) AS cart_id FROM carts WHERE user_id IS NOT NULL
               GROUP BY user_id),
lines AS (SELECT h.user_id, ci.book_id, SUM(ci.quantity) AS quantity
          FROM cart_items ci JOIN heads h ON ci.cart_id = h.cart_id GROUP BY h.user_id, ci.book_id),
r AS (SELECT DISTINCT user_id, book_id FROM cart_commands
      WHERE action = 'remove' AND user_id IS NOT NULL AND book_id IS NOT NULL)
SELECT l.user_id, l.book_id, l.quantity FROM lines l
JOIN r ON l.user_id = r.user_id AND l.book_id = r.book_id
