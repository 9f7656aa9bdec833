-- Price periods per product: runs of equal price in (time, price) order.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
o AS (
  SELECT product_id, event_time, price,
         CASE WHEN lag(price) OVER w = price THEN 0 ELSE 1 END AS new_period
  FROM clean WINDOW w AS (PARTITION BY product_id ORDER BY event_time, price)
),
n AS (
  SELECT *, sum(new_period) OVER (PARTITION BY product_id ORDER BY event_time, price
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM o
),
g AS (SELECT product_id, period, min(event_time) AS valid_from, min(price) AS price, count(*) AS events
      FROM n GROUP BY product_id, period)
SELECT product_id, valid_from, price, lead(valid_from) OVER (PARTITION BY product_id ORDER BY period) AS valid_to, events
FROM g
