-- Top three brands per category by purchase revenue, dense ranks.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
s AS (SELECT category_id, lower(trim(brand)) AS brand, count(*) AS purchases, round(sum(price), 6) AS revenue
      FROM clean WHERE t = 'purchase' AND brand IS NOT NULL AND trim(brand) <> ''
      GROUP BY category_id, lower(trim(brand))),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS INTEGER) AS brand_rank FROM s)
SELECT * FROM r WHERE brand_rank <= 3
