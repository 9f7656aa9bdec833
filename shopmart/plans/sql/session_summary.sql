-- One summary row per session.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT user_session, min(user_id) AS user_id, min(event_time) AS first_time, max(event_time) AS last_time,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_seconds,
       count(*) AS events, count(*) FILTER (WHERE t = 'view') AS views,
       count(*) FILTER (WHERE t = 'cart') AS carts, count(*) FILTER (WHERE t = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (WHERE t = 'purchase'), 0.0) AS purchase_value,
       count(DISTINCT product_id) AS products
FROM clean WHERE user_session IS NOT NULL GROUP BY user_session
