-- Price statistics and event count per category over all clean events.
WITH clean AS (
  SELECT * FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT category_id, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       count(*) AS total_events
FROM clean GROUP BY category_id
