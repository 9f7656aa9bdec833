-- Per normalized brand: events, users, purchases and purchase revenue.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT lower(trim(brand)) AS brand, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE t = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (WHERE t = 'purchase'), 0.0) AS revenue
FROM clean WHERE brand IS NOT NULL AND trim(brand) <> ''
GROUP BY lower(trim(brand))
