-- Each job's distinct stages with the stage's latest attempt status and shuffle bytes.
WITH links AS (
  SELECT DISTINCT run_id, job_id, status AS job_status, unnest(stage_ids) AS stage_id FROM run_jobs
),
latest AS (
  SELECT run_id, stage_id,
         arg_max(struct_pack(st := status, rb := shuffle_read_bytes, wb := shuffle_write_bytes), attempt_id) AS s
  FROM run_stages GROUP BY run_id, stage_id
)
SELECT l.run_id, l.job_id, l.stage_id, l.job_status, s.st AS stage_status,
       s.rb AS shuffle_read_bytes, s.wb AS shuffle_write_bytes
FROM links l LEFT JOIN latest ON l.run_id = latest.run_id AND l.stage_id = latest.stage_id
