-- Products with at least 0.1% of all clean events, with their exact event counts.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT product_id, count(*) AS approx_events FROM clean GROUP BY product_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM clean)
