-- Kept rows of non-repeat landed files.
WITH file_lines AS (
  SELECT file_name, max(landed_at) AS landed_at,
         list(line ORDER BY line_no) AS content, list(line_no ORDER BY line_no) AS numbers
  FROM event_lines GROUP BY file_name
),
counting AS (
  SELECT file_name FROM file_lines a
  WHERE NOT EXISTS (
    SELECT 1 FROM file_lines b
    WHERE b.content = a.content AND b.numbers = a.numbers
      AND (b.landed_at < a.landed_at OR (b.landed_at = a.landed_at AND b.file_name < a.file_name)))
),
parsed AS (
  SELECT file_name, line_no, line, landed_at, fields, len(fields) AS n_fields,
         f[1] AS f_time, f[2] AS event_type, f[3] AS f_product, f[4] AS f_category, f[5] AS category_code,
         f[6] AS brand, f[7] AS f_price, f[8] AS f_user, f[9] AS user_session
  FROM (
    SELECT *, list_transform(fields, lambda x: CASE WHEN x = '' THEN NULL ELSE x END) AS f
    FROM (
      SELECT *, list_transform(
               regexp_extract_all(',' || txt, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                         THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
      FROM (SELECT *, regexp_replace(line, '\r$', '') AS txt FROM event_lines)
      WHERE trim(txt) <> ''
        AND txt <> 'event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session'
    )
  )
),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(f_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$')
         THEN timezone('UTC', try_strptime(f_time, '%Y-%m-%d %H:%M:%S UTC')) END AS event_time,
    CASE WHEN regexp_matches(f_product, '^[+-]?\d+$') THEN TRY_CAST(f_product AS BIGINT) END AS product_id,
    CASE WHEN regexp_matches(f_category, '^[+-]?\d+$') THEN TRY_CAST(f_category AS BIGINT) END AS category_id,
    CASE WHEN f_price = 'NaN' THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_matches(f_price, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
              AND NOT isinf(TRY_CAST(f_price AS DOUBLE)) THEN TRY_CAST(f_price AS DOUBLE) END AS price,
    CASE WHEN regexp_matches(f_user, '^[+-]?\d+$') THEN TRY_CAST(f_user AS BIGINT) END AS user_id
  FROM parsed
)
SELECT file_name, line_no, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM typed
WHERE file_name IN (SELECT file_name FROM counting) AND product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL AND user_id IS NOT NULL AND NOT isnan(price)
