-- Category by event type counts.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT category_id,
  count(*) FILTER (WHERE t = 'view') AS view, count(*) FILTER (WHERE t = 'cart') AS cart,
  count(*) FILTER (WHERE t = 'remove_from_cart') AS remove_from_cart,
  count(*) FILTER (WHERE t = 'purchase') AS purchase
FROM clean GROUP BY category_id
