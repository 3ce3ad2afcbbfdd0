-- The catalog book named by every add, update and remove.
SELECT c.seq, c.book_id, b.book_id IS NOT NULL AS found, b.title, b.author, b.price,
       b.genre AS vibe
FROM (SELECT DISTINCT seq, book_id FROM cart_commands
      WHERE action IN ('add', 'update', 'remove')) c
LEFT JOIN books b ON c.book_id = b.book_id
