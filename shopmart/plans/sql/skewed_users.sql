-- Users with more than 1% of all clean events.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT user_id, count(*) AS events, count(*) / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY user_id HAVING count(*) > (SELECT count(*) FROM clean) / 100.0
