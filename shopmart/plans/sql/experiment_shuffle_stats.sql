-- Per experiment label, over runs with stage rows: run count, mean shuffle MiB and run time.
WITH s AS (
  SELECT run_id, round(sum(coalesce(shuffle_read_bytes, 0)) / 1048576.0, 2) AS r,
         round(sum(coalesce(shuffle_write_bytes, 0)) / 1048576.0, 2) AS w
  FROM run_stages GROUP BY run_id
)
SELECT experiment, count(*) AS runs, avg(r) AS mean_shuffle_read_mb, avg(w) AS mean_shuffle_write_mb,
       avg(execution_time_sec) AS mean_execution_time_sec
FROM runs JOIN s USING (run_id) GROUP BY experiment
