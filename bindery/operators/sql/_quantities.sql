-- Shared CTEs: distinct adds and updates with the change their posted quantity makes.
WITH c AS (SELECT DISTINCT seq, user_id, action, book_id, qty_raw FROM cart_commands
           WHERE action IN ('add', 'update')),
t AS (SELECT *, regexp_replace(qty_raw, '^\s+|\s+$', '', 'g') AS txt FROM c),
v AS (SELECT *, CASE WHEN qty_raw IS NULL OR txt = '' THEN 0.0
                     WHEN regexp_full_match(txt, '[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                     THEN COALESCE(TRY_CAST(txt AS DOUBLE),
                                   CASE WHEN txt LIKE '-%' THEN -CAST('inf' AS DOUBLE)
                                        ELSE CAST('inf' AS DOUBLE) END)
                END AS v FROM t),
a AS (SELECT *, CASE WHEN v IS NULL OR v < 1 THEN 1.0 ELSE v END AS av FROM v),
q AS (SELECT seq, user_id, action, book_id, qty_raw,
             CASE WHEN action = 'add' THEN
                    CASE WHEN isinf(av) OR av <> floor(av) OR av > 2147483647 THEN 'bad_quantity' ELSE 'add' END
                  WHEN v IS NULL OR isinf(v) OR v <= 0 THEN 'delete'
                  WHEN v <> floor(v) OR v > 2147483647 THEN 'bad_quantity' ELSE 'set' END AS op,
             CASE WHEN action = 'add' AND NOT (isinf(av) OR av <> floor(av) OR av > 2147483647)
                    THEN CAST(av AS BIGINT)
                  WHEN action = 'update' AND v IS NOT NULL AND NOT isinf(v) AND v > 0
                       AND v = floor(v) AND v <= 2147483647 THEN CAST(v AS BIGINT) END AS amount
      FROM a),
heads AS (SELECT user_id, MIN(cart_id) AS cart_id FROM carts WHERE user_id IS NOT NULL GROUP BY user_id),
lines AS (SELECT h.user_id, ci.book_id, SUM(ci.quantity) AS quantity
          FROM cart_items ci JOIN heads h ON ci.cart_id = h.cart_id GROUP BY h.user_id, ci.book_id)
