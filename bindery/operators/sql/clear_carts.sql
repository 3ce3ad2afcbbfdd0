-- Clears applied alone: each requesting user's cart emptied, new carts numbered by first clear.
WITH heads AS (SELECT user_id, MIN(cart_id) AS cart_id FROM carts WHERE user_id IS NOT NULL
               GROUP BY user_id),
lines AS (SELECT h.user_id, COUNT(DISTINCT ci.book_id) + MAX(CASE WHEN ci.book_id IS NULL THEN 1 ELSE 0 END) AS n
          FROM cart_items ci JOIN heads h ON ci.cart_id = h.cart_id GROUP BY h.user_id),
c AS (SELECT user_id, MIN(seq) AS first_seq FROM (SELECT DISTINCT seq, user_id FROM cart_commands
      WHERE action = 'clear' AND user_id IS NOT NULL) x GROUP BY user_id),
known AS (SELECT c.user_id, h.cart_id, COALESCE(l.n, 0) AS lines_deleted FROM c
          JOIN heads h ON c.user_id = h.user_id LEFT JOIN lines l ON c.user_id = l.user_id),
new AS (SELECT c.user_id, (SELECT MAX(cart_id) FROM carts) + ROW_NUMBER() OVER (ORDER BY c.first_seq) AS cart_id,
               0 AS lines_deleted
        FROM c WHERE c.user_id NOT IN (SELECT user_id FROM heads))
SELECT user_id, cart_id, CAST(lines_deleted AS BIGINT) AS lines_deleted,
       CAST(0 AS DECIMAL(12,2)) AS stored_total FROM known
UNION ALL
SELECT user_id, cart_id, CAST(lines_deleted AS BIGINT), CAST(0 AS DECIMAL(12,2)) FROM new
