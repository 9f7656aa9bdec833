-- Per distinct cart: whether the same user bought the product within the next 60 minutes.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
carts AS (SELECT DISTINCT user_id, product_id, event_time AS cart_time FROM clean WHERE t = 'cart'),
buys AS (SELECT DISTINCT user_id, product_id, event_time FROM clean WHERE t = 'purchase'),
m AS (
  SELECT c.user_id, c.product_id, c.cart_time, min(b.event_time) AS first_buy
  FROM carts c LEFT JOIN buys b ON b.user_id = c.user_id AND b.product_id = c.product_id
   AND b.event_time >= c.cart_time AND b.event_time <= c.cart_time + INTERVAL 60 MINUTE
  GROUP BY c.user_id, c.product_id, c.cart_time
)
SELECT user_id, product_id, cart_time, first_buy IS NOT NULL AS purchased,
       (epoch_us(first_buy) - epoch_us(cart_time)) / 60e6 AS minutes_to_purchase
FROM m
