-- New carts for requesting users who own none, numbered by first creating command.
WITH c AS (SELECT DISTINCT seq, user_id, action, book_id FROM cart_commands WHERE user_id IS NOT NULL),
req AS (SELECT c.* FROM c LEFT JOIN books b ON c.book_id = b.book_id
        WHERE c.action <> 'add' OR (b.book_id IS NOT NULL AND c.book_id > 0)),
f AS (SELECT user_id, MIN(seq) AS first_seq FROM req GROUP BY user_id),
n AS (SELECT * FROM f WHERE user_id NOT IN (SELECT user_id FROM carts WHERE user_id IS NOT NULL))
SELECT (SELECT MAX(cart_id) FROM carts) + ROW_NUMBER() OVER (ORDER BY first_seq) AS cart_id,
       user_id, CAST(0 AS DECIMAL(12,2)) AS total_amount
FROM n
