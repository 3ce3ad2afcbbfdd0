-- Stored lines whose book or cart is missing.
SELECT ci.cart_item_id, ci.cart_id, ci.book_id, ci.quantity,
       CASE WHEN b.book_id IS NULL AND c.cart_id IS NULL THEN 'both'
            WHEN b.book_id IS NULL THEN 'book' ELSE 'cart' END AS missing
FROM cart_items ci
LEFT JOIN books b ON ci.book_id = b.book_id
LEFT JOIN (SELECT DISTINCT cart_id FROM carts) c ON ci.cart_id = c.cart_id
WHERE b.book_id IS NULL OR c.cart_id IS NULL
