-- Per user: clean events, distinct categories, mean price per event.
WITH clean AS (
  SELECT * FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT user_id, count(*) AS user_events, count(DISTINCT category_id) AS unique_categories,
       avg(price) AS avg_check
FROM clean GROUP BY user_id
