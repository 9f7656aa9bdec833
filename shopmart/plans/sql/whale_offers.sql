-- Per user with more than 50 clean events: top products of their favourite category not bought yet.
WITH clean AS (
  SELECT * FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
activity AS (
  SELECT * FROM clean WHERE user_id IN (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50)
),
top AS (
  SELECT category_id, product_id, CAST(rank() OVER (PARTITION BY category_id ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM activity GROUP BY category_id, product_id
  QUALIFY rank <= 5
),
favourites AS (
  SELECT user_id, category_id FROM activity GROUP BY user_id, category_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1
)
SELECT f.user_id, f.category_id, t.product_id, t.rank
FROM favourites f JOIN top t ON f.category_id = t.category_id
WHERE NOT EXISTS (SELECT 1 FROM activity a WHERE a.user_id = f.user_id AND a.product_id = t.product_id
                  AND lower(trim(a.event_type)) = 'purchase')
