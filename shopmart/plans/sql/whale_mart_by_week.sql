-- Per UTC week: top products per category among users with more than 50 clean events in it.
WITH clean AS (
  SELECT *, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week_start
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
baseline AS (
  SELECT week_start, category_id, avg(price) AS avg_price, max(price) AS max_price,
         min(price) AS min_price, count(*) AS total_events
  FROM clean GROUP BY ALL
),
whales AS (SELECT week_start, user_id FROM clean GROUP BY ALL HAVING count(*) > 50),
products AS (
  SELECT week_start, category_id, product_id, count(*) AS whale_interactions
  FROM clean SEMI JOIN whales USING (week_start, user_id) GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY week_start, category_id
                              ORDER BY whale_interactions DESC) AS INTEGER) AS rank
  FROM products
)
SELECT week_start, category_id, product_id, whale_interactions, rank,
       avg_price, max_price, min_price, total_events
FROM ranked JOIN baseline USING (week_start, category_id)
WHERE rank <= 5
