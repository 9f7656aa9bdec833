-- Each user's most frequent category (smallest id on ties) and its share.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
c AS (SELECT user_id, category_id, count(*) AS n FROM clean GROUP BY user_id, category_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category_id) AS rn,
             sum(n) OVER (PARTITION BY user_id) AS total FROM c)
SELECT user_id, category_id, n AS events, n / total AS share FROM r WHERE rn = 1
