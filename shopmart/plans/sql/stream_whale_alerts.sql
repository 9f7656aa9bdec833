-- Users with more than 50 clean events: time of the 51st by event time, and their count.
WITH clean AS (
  SELECT * FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
r AS (SELECT user_id, event_time, row_number() OVER (PARTITION BY user_id ORDER BY event_time) AS rn,
             count(*) OVER (PARTITION BY user_id) AS events FROM clean)
SELECT user_id, event_time AS crossing_time, events FROM r WHERE rn = 51
