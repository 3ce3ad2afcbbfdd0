-- Every book as a listing card.
SELECT book_id AS id, title, author, CAST(COALESCE(price, 0) AS DECIMAL(12,2)) AS price,
       CAST(CAST(COALESCE(price, 0) AS DECIMAL(12,2)) AS VARCHAR) AS price_text,
       genre AS vibe, 'Staff pick' AS badge
FROM books
