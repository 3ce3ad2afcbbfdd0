-- The spotlight book: the lowest id, with badge and description from its genre.
SELECT book_id AS id, title, author, CAST(COALESCE(price, 0) AS DECIMAL(12,2)) AS price,
       genre AS tagline, COALESCE(NULLIF(genre, ''), 'Featured') AS badge,
       COALESCE(NULLIF(genre, ''), 'A new arrival waiting on the front table.') AS description
FROM books ORDER BY book_id LIMIT 1
