-- Event counts over every subset of (category, event type, day).
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT category_id, t AS event_type, day, count(*) AS events
FROM clean GROUP BY CUBE (category_id, t, day)
