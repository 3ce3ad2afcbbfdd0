-- Every row that breaks a key the cart jobs rely on.
SELECT 'carts' AS table_name, c.cart_id AS row_id, 'second_cart' AS problem
FROM carts c JOIN (SELECT user_id, MIN(cart_id) AS m FROM carts GROUP BY user_id) f
  ON c.user_id = f.user_id WHERE c.cart_id > f.m
UNION ALL
SELECT 'cart_items', ci.cart_item_id, 'duplicate_line'
FROM cart_items ci JOIN (SELECT cart_id, book_id, MIN(cart_item_id) AS m FROM cart_items
                         GROUP BY cart_id, book_id) f
  ON ci.cart_id IS NOT DISTINCT FROM f.cart_id AND ci.book_id IS NOT DISTINCT FROM f.book_id
WHERE ci.cart_item_id > f.m
UNION ALL
SELECT 'cart_items', cart_item_id, 'line_without_cart' FROM cart_items
WHERE cart_id IS NULL OR cart_id NOT IN (SELECT cart_id FROM carts WHERE cart_id IS NOT NULL)
UNION ALL
SELECT 'cart_items', cart_item_id, 'line_without_book' FROM cart_items
WHERE book_id IS NULL OR book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)
UNION ALL
SELECT 'carts', cart_id, 'cart_without_user' FROM carts
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'users', u.user_id, 'shared_email'
FROM users u JOIN (SELECT LOWER(email) AS k, MIN(user_id) AS m FROM users WHERE email IS NOT NULL
                   GROUP BY LOWER(email)) f
  ON LOWER(u.email) = f.k WHERE u.user_id > f.m
