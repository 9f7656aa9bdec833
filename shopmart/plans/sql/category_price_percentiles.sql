-- Exact price quartiles and 95th percentile per category.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT category_id, count(*) AS events, quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
       quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.95) AS p95
FROM clean GROUP BY category_id
