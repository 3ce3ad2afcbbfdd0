-- Visible stored lines, units and value per shelf label.
SELECT COALESCE(b.genre, 'General') AS label, COUNT(*) AS lines, SUM(ci.quantity) AS units,
       CAST(SUM(COALESCE(b.price, 0) * ci.quantity) AS DECIMAL(38,2)) AS value
FROM cart_items ci JOIN books b ON ci.book_id = b.book_id
GROUP BY COALESCE(b.genre, 'General')
