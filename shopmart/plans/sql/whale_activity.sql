-- Every clean event of a whale, unchanged.
WITH clean AS (
  SELECT * FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
whales AS (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50)
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM clean WHERE user_id IN (SELECT user_id FROM whales)
