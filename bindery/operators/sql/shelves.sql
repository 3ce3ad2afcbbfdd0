-- Genre labels numbered into shelves, with blurb and cycling accent colour.
WITH g AS (SELECT COALESCE(genre, 'General') AS label, COUNT(*) AS count FROM books
           GROUP BY COALESCE(genre, 'General')),
n AS (SELECT label, count, ROW_NUMBER() OVER (ORDER BY count DESC, label) AS pos FROM g)
SELECT CAST(pos AS INTEGER) AS position,
       CASE WHEN label = '' THEN 'Shelf ' || CAST(pos AS VARCHAR) ELSE label END AS label,
       count, CAST(count AS VARCHAR) || ' titles ready to browse' AS blurb,
       CASE (pos - 1) % 4 WHEN 0 THEN '#fff7ed' WHEN 1 THEN '#e0f2fe'
                          WHEN 2 THEN '#f3e8ff' ELSE '#ecfeff' END AS accent
FROM n
