-- Visits per user split at gaps of more than 30 minutes.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
o AS (
  SELECT user_id, event_time, product_id,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_visit
  FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
),
n AS (SELECT *, sum(new_visit) OVER (PARTITION BY user_id ORDER BY event_time
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no FROM o)
SELECT user_id, CAST(visit_no AS INTEGER) AS visit_no, min(event_time) AS visit_start, max(event_time) AS visit_end,
       count(*) AS events, count(DISTINCT product_id) AS products
FROM n GROUP BY user_id, visit_no
