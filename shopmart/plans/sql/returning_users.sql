-- Users active both before and after 2026-03-16 00:00 UTC.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
)
SELECT user_id, count(*) FILTER (WHERE event_time < TIMESTAMPTZ '2026-03-16 00:00:00+00') AS events_before,
       count(*) FILTER (WHERE event_time >= TIMESTAMPTZ '2026-03-16 00:00:00+00') AS events_after
FROM clean GROUP BY user_id
HAVING count(*) FILTER (WHERE event_time < TIMESTAMPTZ '2026-03-16 00:00:00+00') > 0
   AND count(*) FILTER (WHERE event_time >= TIMESTAMPTZ '2026-03-16 00:00:00+00') > 0
