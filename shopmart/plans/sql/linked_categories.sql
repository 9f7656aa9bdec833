-- Connected components of categories linked by a shared product.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
pc AS (SELECT DISTINCT product_id, category_id FROM clean),
e AS (SELECT DISTINCT a.category_id AS x, b.category_id AS y FROM pc a JOIN pc b ON a.product_id = b.product_id),
reach AS (
  WITH RECURSIVE r(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x)
  SELECT * FROM r
)
SELECT x AS category_id, min(y) AS component_id, count(DISTINCT y) AS component_size FROM reach GROUP BY x
