-- Products viewed but never purchased.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT product_id, count(*) FILTER (WHERE t = 'view') AS views,
       count(DISTINCT user_id) FILTER (WHERE t = 'view') AS viewers
FROM clean GROUP BY product_id
HAVING count(*) FILTER (WHERE t = 'view') > 0 AND count(*) FILTER (WHERE t = 'purchase') = 0
