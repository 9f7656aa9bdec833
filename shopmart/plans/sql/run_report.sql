-- One report record per run: run facts, job/stage totals, shuffle MiB and last step timings.
WITH s AS (
  SELECT run_id, count(*) AS stages_count, count(*) FILTER (WHERE status = 'COMPLETE') AS stages_completed,
         sum(coalesce(shuffle_read_bytes, 0)) AS rb, sum(coalesce(shuffle_write_bytes, 0)) AS wb
  FROM run_stages GROUP BY run_id
),
j AS (
  SELECT run_id, count(*) AS jobs_count, count(*) FILTER (WHERE status = 'SUCCEEDED') AS jobs_succeeded
  FROM run_jobs GROUP BY run_id
),
last AS (
  SELECT run_id, stage, arg_max(seconds, seq) AS seconds FROM stage_timings GROUP BY run_id, stage
),
t AS (SELECT run_id, map_from_entries(list(struct_pack(k := stage, v := seconds))) AS m FROM last GROUP BY run_id)
SELECT r.run_id, r.experiment, r.nodes, r.optimized, r.multiply, r.execution_time_sec, r.memory_used_mb,
       coalesce(j.jobs_count, 0) AS jobs_count, coalesce(j.jobs_succeeded, 0) AS jobs_succeeded,
       coalesce(s.stages_count, 0) AS stages_count, coalesce(s.stages_completed, 0) AS stages_completed,
       round(coalesce(s.rb, 0) / 1048576.0, 2) AS shuffle_read_mb,
       round(coalesce(s.wb, 0) / 1048576.0, 2) AS shuffle_write_mb,
       coalesce(t.m, MAP {}) AS stages_timing
FROM runs r LEFT JOIN s ON r.run_id = s.run_id LEFT JOIN j ON r.run_id = j.run_id
LEFT JOIN t ON r.run_id = t.run_id
