-- The six books with the highest ids.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY book_id DESC) AS INTEGER) AS position, book_id AS id,
       title, author, CAST(COALESCE(price, 0) AS DECIMAL(12,2)) AS price, genre AS vibe,
       'Staff pick' AS badge
FROM (SELECT * FROM books ORDER BY book_id DESC LIMIT 6) t
