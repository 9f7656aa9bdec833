-- Weekly cohorts by first activity and their activity in later weeks.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week FROM clean),
c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY user_id),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, sz.cohort_size,
       count(*) AS active_users, count(*) / sz.cohort_size AS retention
FROM uw JOIN c USING (user_id) JOIN sz USING (cohort_week)
GROUP BY c.cohort_week, week_offset, sz.cohort_size
