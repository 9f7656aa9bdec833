-- Per distinct purchase: the buyer's last view of the product at or before it, cheapest on ties.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
p AS (SELECT DISTINCT user_id, product_id, event_time AS purchase_time, price AS purchase_price
      FROM clean WHERE t = 'purchase'),
v AS (SELECT user_id, product_id, event_time, price FROM clean WHERE t = 'view'),
j AS (
  SELECT p.*, v.event_time AS view_time, v.price AS view_price,
         row_number() OVER (PARTITION BY p.user_id, p.product_id, p.purchase_time, p.purchase_price
                            ORDER BY v.event_time DESC NULLS LAST, v.price ASC) AS rn
  FROM p LEFT JOIN v ON v.user_id = p.user_id AND v.product_id = p.product_id AND v.event_time <= p.purchase_time
)
SELECT user_id, product_id, purchase_time, purchase_price, view_time, view_price,
       purchase_price - view_price AS price_change
FROM j WHERE rn = 1
