-- Users with more than 50 clean events.
WITH clean AS (
  SELECT * FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50
