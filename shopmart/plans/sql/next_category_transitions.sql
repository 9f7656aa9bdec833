-- Category to next category transitions within sessions, with probabilities.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
o AS (SELECT category_id AS from_category,
             lead(category_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id, category_id) AS to_category
      FROM clean WHERE user_session IS NOT NULL),
c AS (SELECT from_category, to_category, count(*) AS transitions FROM o WHERE to_category IS NOT NULL
      GROUP BY from_category, to_category)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_category) AS probability FROM c
