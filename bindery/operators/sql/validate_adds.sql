-- Logged-in adds checked against the catalog.
SELECT c.seq, c.user_id, c.book_id,
       COALESCE(b.book_id IS NOT NULL AND c.book_id > 0, FALSE) AS accepted,
       CASE WHEN b.book_id IS NOT NULL AND c.book_id > 0 THEN NULL ELSE 'unknown_book' END AS reason
FROM (SELECT DISTINCT seq, user_id, book_id FROM cart_commands
      WHERE action = 'add' AND user_id IS NOT NULL) c
LEFT JOIN books b ON c.book_id = b.book_id
