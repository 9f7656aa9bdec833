-- Events per whole UTC minute and normalized event type over the whole table.
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       lower(trim(event_type)) AS event_type, count(*) AS events
FROM shop_events GROUP BY ALL
