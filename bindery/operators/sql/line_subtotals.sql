-- Unit price (NULL as 0) and exact subtotal of every visible line.
SELECT ci.cart_item_id, ci.cart_id, b.book_id,
       CAST(COALESCE(b.price, 0) AS DECIMAL(12,2)) AS unit_price, ci.quantity AS qty,
       CAST(COALESCE(b.price, 0) * ci.quantity AS DECIMAL(38,2)) AS subtotal
FROM cart_items ci JOIN books b ON ci.book_id = b.book_id
