-- Whale mart: top products per category among users with
-- more than 50 clean events, with the category's price statistics.
WITH clean AS (
  SELECT * FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),

baseline AS (
  SELECT category_id, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
         count(*) AS total_events
  FROM clean GROUP BY category_id
),
whales AS (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50),
wp AS (
  SELECT product_id, category_id, count(*) AS whale_interactions
  FROM clean WHERE user_id IN (SELECT user_id FROM whales)
  GROUP BY product_id, category_id
),
ranked AS (
  SELECT product_id, category_id, whale_interactions,
         CAST(rank() OVER (PARTITION BY category_id ORDER BY whale_interactions DESC) AS INTEGER) AS rank
  FROM wp
)
SELECT r.category_id, r.product_id, r.whale_interactions, r.rank,
       b.avg_price, b.max_price, b.min_price, b.total_events
FROM ranked r JOIN baseline b ON r.category_id = b.category_id
WHERE r.rank <= 5
