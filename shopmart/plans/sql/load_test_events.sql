SELECT e.* FROM shop_events e, range(3)
WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND user_id IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price)
