-- The twenty books with the most units in visible stored lines.
WITH t AS (
  SELECT b.book_id, b.title, SUM(ci.quantity) AS units, COUNT(DISTINCT ci.cart_id) AS carts
  FROM cart_items ci JOIN books b ON ci.book_id = b.book_id GROUP BY b.book_id, b.title),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY units DESC, book_id) AS rn FROM t)
SELECT CAST(rn AS INTEGER) AS rank, book_id, title, units, carts FROM r WHERE rn <= 20
