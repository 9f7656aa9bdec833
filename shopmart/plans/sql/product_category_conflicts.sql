-- Products under more than one category.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT product_id, list_sort(list(DISTINCT category_id)) AS categories, count(*) AS events
FROM clean GROUP BY product_id HAVING count(DISTINCT category_id) > 1
