-- Rows kept and dropped by cleaning; a row counts under the first column that it lacks.
WITH judged AS (
  SELECT CASE WHEN product_id IS NULL THEN 'missing_product_id'
              WHEN user_id IS NULL THEN 'missing_user_id'
              WHEN category_id IS NULL THEN 'missing_category_id'
              WHEN price IS NULL OR isnan(price) THEN 'missing_price'
              ELSE 'kept' END AS outcome
  FROM shop_events
),
outcomes AS (
  SELECT unnest(['kept', 'missing_product_id', 'missing_user_id', 'missing_category_id', 'missing_price']) AS outcome
)
SELECT o.outcome, count(j.outcome) AS row_count
FROM outcomes o LEFT JOIN judged j ON o.outcome = j.outcome
GROUP BY o.outcome
