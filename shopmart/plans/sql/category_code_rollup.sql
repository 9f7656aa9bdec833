-- Events and users by category path depth 1, 2 and 3.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
p AS (
  SELECT user_id, split_part(category_code, '.', 1) AS level_1,
         CASE WHEN strpos(category_code, '.') > 0 THEN split_part(category_code, '.', 2) END AS level_2,
         CASE WHEN length(category_code) - length(replace(category_code, '.', '')) >= 2
              THEN substr(category_code, length(split_part(category_code, '.', 1)) + length(split_part(category_code, '.', 2)) + 3) END AS level_3
  FROM clean WHERE category_code IS NOT NULL
)
SELECT 1 AS depth, level_1, NULL AS level_2, NULL AS level_3, count(*) AS events, count(DISTINCT user_id) AS users
FROM p GROUP BY level_1
UNION ALL
SELECT 2, level_1, level_2, NULL, count(*), count(DISTINCT user_id) FROM p GROUP BY level_1, level_2
UNION ALL
SELECT 3, level_1, level_2, level_3, count(*), count(DISTINCT user_id) FROM p GROUP BY level_1, level_2, level_3
