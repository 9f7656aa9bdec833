-- Recency, frequency and monetary value per buyer, scored 1 to 5 by rank.
WITH clean AS (
  SELECT *, lower(trim(event_type)) AS t, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
    AND user_id IS NOT NULL AND NOT isnan(price)
),
b AS (
  SELECT user_id, (epoch_us((SELECT max(event_time) FROM clean)) - epoch_us(max(event_time))) / 86400e6 AS recency_days,
         count(*) AS frequency, round(sum(price), 6) AS monetary
  FROM clean WHERE t = 'purchase' GROUP BY user_id
),
n AS (SELECT count(*) AS n FROM b)
SELECT user_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM b
