-- Per user: first and last event, active days, events and first purchase.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(DISTINCT day) AS active_days,
       count(*) AS events, min(event_time) FILTER (WHERE t = 'purchase') AS first_purchase
FROM clean GROUP BY user_id
