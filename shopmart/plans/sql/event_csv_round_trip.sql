-- Writing events as CSV and reading them back changes nothing.
SELECT * FROM shop_events
