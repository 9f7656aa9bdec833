WITH clean AS (
  SELECT * FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND user_id IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price)
), baseline AS (SELECT category_id, avg(price) AS baseline FROM clean GROUP BY category_id)
SELECT category_id, CAST(event_time AS DATE) AS day, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, any_value(baseline) AS baseline_avg_price
FROM clean JOIN baseline USING (category_id) GROUP BY category_id, day
