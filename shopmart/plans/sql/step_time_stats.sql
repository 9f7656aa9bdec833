-- Per experiment label, replication factor and step: recordings, mean, median and max seconds.
SELECT r.experiment, r.multiply, t.stage, count(*) AS recordings, avg(t.seconds) AS mean_seconds,
       quantile_cont(t.seconds, 0.5) AS median_seconds, max(t.seconds) AS max_seconds
FROM stage_timings t JOIN runs r ON t.run_id = r.run_id
GROUP BY r.experiment, r.multiply, t.stage
