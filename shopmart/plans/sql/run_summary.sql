-- Per run in run_stages or run_jobs: job and stage counts, shuffle MiB rounded to 2 places.
WITH s AS (
  SELECT run_id, count(*) AS stages_count, count(*) FILTER (WHERE status = 'COMPLETE') AS stages_completed,
         sum(coalesce(shuffle_read_bytes, 0)) AS rb, sum(coalesce(shuffle_write_bytes, 0)) AS wb
  FROM run_stages GROUP BY run_id
),
j AS (
  SELECT run_id, count(*) AS jobs_count, count(*) FILTER (WHERE status = 'SUCCEEDED') AS jobs_succeeded
  FROM run_jobs GROUP BY run_id
)
SELECT coalesce(s.run_id, j.run_id) AS run_id,
       coalesce(j.jobs_count, 0) AS jobs_count, coalesce(j.jobs_succeeded, 0) AS jobs_succeeded,
       coalesce(s.stages_count, 0) AS stages_count, coalesce(s.stages_completed, 0) AS stages_completed,
       round(coalesce(s.rb, 0) / 1048576.0, 2) AS shuffle_read_mb,
       round(coalesce(s.wb, 0) / 1048576.0, 2) AS shuffle_write_mb
FROM s FULL OUTER JOIN j ON s.run_id = j.run_id
