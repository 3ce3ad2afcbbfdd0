-- Shelf labels equal to another label after trimming white space and lower-casing.
WITH g AS (SELECT COALESCE(genre, 'General') AS label, COUNT(*) AS count FROM books
           GROUP BY COALESCE(genre, 'General')),
c AS (SELECT label, count, LOWER(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS canonical
      FROM g WHERE label <> ''),
n AS (SELECT canonical, COUNT(*) AS group_labels FROM c GROUP BY canonical HAVING COUNT(*) >= 2)
SELECT c.label, c.canonical, c.count, n.group_labels FROM c JOIN n ON c.canonical = n.canonical
