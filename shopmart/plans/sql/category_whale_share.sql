-- Per category: clean events, those by whales and the whales' share.
WITH clean AS (
  SELECT * FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
whales AS (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50)
SELECT category_id, count(*) AS total_events,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM whales)) AS whale_events,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM whales)) / count(*) AS whale_share
FROM clean GROUP BY category_id
