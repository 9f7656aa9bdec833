-- Clean events: required columns present, price not NaN; everything else unchanged.
WITH clean AS (
  SELECT * FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM clean
