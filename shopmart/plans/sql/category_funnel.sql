-- Per category funnel counts and the users behind them.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT category_id,
  count(*) FILTER (WHERE t = 'view') AS views, count(*) FILTER (WHERE t = 'cart') AS carts,
  count(*) FILTER (WHERE t = 'remove_from_cart') AS removals, count(*) FILTER (WHERE t = 'purchase') AS purchases,
  count(DISTINCT user_id) FILTER (WHERE t = 'view') AS viewers,
  count(DISTINCT user_id) FILTER (WHERE t = 'purchase') AS buyers,
  CASE WHEN count(*) FILTER (WHERE t = 'view') > 0
       THEN count(*) FILTER (WHERE t = 'purchase') / count(*) FILTER (WHERE t = 'view') END AS purchases_per_view
FROM clean GROUP BY category_id
