-- Per session start day: carting sessions and those without a purchase.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
s AS (SELECT user_session, CAST(timezone('UTC', min(event_time)) AS DATE) AS day,
             bool_or(t = 'cart') AS carted, bool_or(t = 'purchase') AS bought
      FROM clean WHERE user_session IS NOT NULL GROUP BY user_session)
SELECT day, count(*) AS carting_sessions, count(*) FILTER (WHERE NOT bought) AS abandoned,
       count(*) FILTER (WHERE NOT bought) / count(*) AS abandonment_rate
FROM s WHERE carted GROUP BY day
