-- Visible stored cart lines: an inner match of cart_items to books.
SELECT ci.cart_item_id, ci.cart_id, b.book_id AS id, b.title, b.price, ci.quantity AS qty
FROM cart_items ci JOIN books b ON ci.book_id = b.book_id
