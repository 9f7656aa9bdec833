-- Per run: most overlapping stage attempts, and time with and without a running one.
WITH ran AS (
  SELECT run_id, epoch_us(submitted_at) AS s, epoch_us(completed_at) AS e
  FROM run_stages WHERE completed_at > submitted_at
),
moments AS (SELECT run_id, s AS moment FROM ran UNION SELECT run_id, e FROM ran),
steps AS (SELECT run_id, moment, lead(moment) OVER (PARTITION BY run_id ORDER BY moment) AS until FROM moments),
levels AS (
  SELECT t.run_id, t.moment, t.until, count(r.s) AS running
  FROM steps t LEFT JOIN ran r ON r.run_id = t.run_id AND r.s <= t.moment AND r.e > t.moment
  GROUP BY t.run_id, t.moment, t.until
)
SELECT a.run_id, CAST(coalesce(max(l.running), 0) AS BIGINT) AS max_parallel,
       coalesce(sum(l.until - l.moment) FILTER (l.running > 0), 0) / 1e6 AS busy_seconds,
       coalesce(sum(l.until - l.moment) FILTER (l.running = 0), 0) / 1e6 AS idle_seconds
FROM (SELECT DISTINCT run_id FROM run_stages) a LEFT JOIN levels l ON a.run_id = l.run_id
GROUP BY a.run_id
