-- Product pairs bought together in at least two sessions.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
i AS (SELECT DISTINCT user_session, product_id FROM clean WHERE user_session IS NOT NULL AND t = 'purchase')
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions
FROM i a JOIN i b ON a.user_session = b.user_session AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 2
