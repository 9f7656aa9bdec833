-- Clean events with the UTC day they happened on.
SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS day
FROM shop_events
WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
  AND user_id IS NOT NULL AND NOT isnan(price)
