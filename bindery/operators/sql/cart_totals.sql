-- Shown total (NULL as 0) and value of the visible lines of every cart.
WITH v AS (
  SELECT ci.cart_id, SUM(COALESCE(b.price, 0) * ci.quantity) AS s
  FROM cart_items ci JOIN books b ON ci.book_id = b.book_id GROUP BY ci.cart_id)
SELECT c.cart_id, c.user_id, CAST(COALESCE(c.total_amount, 0) AS DECIMAL(12,2)) AS stored_total,
       CAST(COALESCE(v.s, 0) AS DECIMAL(38,2)) AS computed_total
FROM carts c LEFT JOIN v ON c.cart_id = v.cart_id
