-- One-row data quality summary of the raw event table.
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE product_id IS NULL) AS missing_product_id,
  count(*) FILTER (WHERE category_id IS NULL) AS missing_category_id,
  count(*) FILTER (WHERE user_id IS NULL) AS missing_user_id,
  count(*) FILTER (WHERE user_session IS NULL) AS missing_session,
  count(*) FILTER (WHERE price IS NULL) AS missing_price,
  count(*) FILTER (WHERE isnan(price)) AS nan_price,
  count(*) FILTER (WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
                   AND user_id IS NOT NULL AND NOT isnan(price)) AS clean_rows,
  count(*) FILTER (WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
                   AND user_id IS NOT NULL AND NOT isnan(price) AND price = 0) AS zero_price,
  count(*) FILTER (WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
                   AND user_id IS NOT NULL AND NOT isnan(price) AND price < 0) AS negative_price,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events)) AS repeated_rows,
  count(*) FILTER (WHERE event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')) AS odd_event_type
FROM shop_events
