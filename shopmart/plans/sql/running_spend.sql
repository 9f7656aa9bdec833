-- Each buyer's purchases, spend and cumulative spend at every purchase time.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
p AS (SELECT user_id, event_time, count(*) AS purchases, sum(price) AS spend
      FROM clean WHERE t = 'purchase' GROUP BY user_id, event_time)
SELECT user_id, event_time, purchases, spend,
       sum(spend) OVER (PARTITION BY user_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_spend
FROM p
