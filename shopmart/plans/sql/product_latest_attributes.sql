-- Per product: its latest clean event's attributes and its event count.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY event_time DESC, price DESC, category_id DESC, brand ASC NULLS FIRST, category_code ASC NULLS FIRST) AS rn,
        count(*) OVER (PARTITION BY product_id) AS events
      FROM clean)
SELECT product_id, event_time AS last_seen, category_id, category_code, brand, price, events FROM r WHERE rn = 1
