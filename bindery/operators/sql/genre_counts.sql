-- Books per shelf label; NULL genre counts as 'General'.
SELECT COALESCE(genre, 'General') AS label, COUNT(*) AS count FROM books
GROUP BY COALESCE(genre, 'General')
