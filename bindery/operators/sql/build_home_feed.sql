-- The home page rows: the spotlight, six staff picks and one shelf per genre label.
WITH g AS (SELECT COALESCE(genre, 'General') AS label, COUNT(*) AS count FROM books
           GROUP BY COALESCE(genre, 'General')),
s AS (SELECT label, count, ROW_NUMBER() OVER (ORDER BY count DESC, label) AS pos FROM g)
SELECT * FROM (
  SELECT 'spotlight' AS section, 1 AS position, book_id, title, author,
         CAST(COALESCE(price, 0) AS DECIMAL(12,2)) AS price, genre,
         COALESCE(NULLIF(genre, ''), 'Featured') AS badge,
         COALESCE(NULLIF(genre, ''), 'A new arrival waiting on the front table.') AS description,
         CAST(NULL AS VARCHAR) AS label, CAST(NULL AS VARCHAR) AS blurb, CAST(NULL AS VARCHAR) AS accent
  FROM books ORDER BY book_id LIMIT 1)
UNION ALL
SELECT 'pick', CAST(ROW_NUMBER() OVER (ORDER BY book_id DESC) AS INTEGER), book_id, title, author,
       CAST(COALESCE(price, 0) AS DECIMAL(12,2)), genre, 'Staff pick', NULL, NULL, NULL, NULL
FROM (SELECT * FROM books ORDER BY book_id DESC LIMIT 6) p
UNION ALL
SELECT 'shelf', CAST(pos AS INTEGER), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CASE WHEN label = '' THEN 'Shelf ' || CAST(pos AS VARCHAR) ELSE label END,
       CAST(count AS VARCHAR) || ' titles ready to browse',
       CASE (pos - 1) % 4 WHEN 0 THEN '#fff7ed' WHEN 1 THEN '#e0f2fe' WHEN 2 THEN '#f3e8ff' ELSE '#ecfeff' END
FROM s
