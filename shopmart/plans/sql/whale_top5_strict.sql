-- Exactly five whale products per category, ties broken by product id.
WITH clean AS (
  SELECT * FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
whales AS (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50),
wp AS (
  SELECT product_id, category_id, count(*) AS whale_interactions
  FROM clean WHERE user_id IN (SELECT user_id FROM whales)
  GROUP BY product_id, category_id
),
numbered AS (
  SELECT category_id, product_id, whale_interactions,
         CAST(row_number() OVER (PARTITION BY category_id
                                 ORDER BY whale_interactions DESC, product_id) AS INTEGER) AS position
  FROM wp
)
SELECT * FROM numbered WHERE position <= 5
