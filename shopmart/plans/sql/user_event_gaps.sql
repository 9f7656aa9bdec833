-- Per user with at least two events: mean and longest gap between consecutive events.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
g AS (SELECT user_id, event_time,
             (epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time))) / 1e6 AS gap
      FROM clean)
SELECT user_id, count(*) AS events,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 / (count(*) - 1) AS mean_gap_seconds,
       max(gap) AS max_gap_seconds
FROM g GROUP BY user_id HAVING count(*) >= 2
