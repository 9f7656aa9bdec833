-- Purchases and revenue per category over clean purchase events.
WITH clean AS (
  SELECT * FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT category_id, count(*) AS purchases, sum(price) AS revenue
FROM clean WHERE lower(trim(event_type)) = 'purchase' GROUP BY category_id
