-- Clean events priced outside p25 - 3 IQR .. p75 + 3 IQR of their category.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
q AS (SELECT category_id, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
      FROM clean GROUP BY category_id),
f AS (SELECT category_id, q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence FROM q)
SELECT c.event_time, c.event_type, c.product_id, c.category_id, c.category_code, c.brand, c.price, c.user_id,
       c.user_session, f.low_fence, f.high_fence
FROM clean c JOIN f ON c.category_id = f.category_id
WHERE c.price < f.low_fence OR c.price > f.high_fence
