-- Run ids missing from at least one of the four telemetry tables.
WITH ids AS (
  SELECT run_id FROM runs UNION SELECT run_id FROM run_stages
  UNION SELECT run_id FROM run_jobs UNION SELECT run_id FROM stage_timings
),
f AS (
  SELECT run_id,
         run_id IN (SELECT run_id FROM runs) AS in_runs,
         run_id IN (SELECT run_id FROM run_stages) AS has_stages,
         run_id IN (SELECT run_id FROM run_jobs) AS has_jobs,
         run_id IN (SELECT run_id FROM stage_timings) AS has_timings
  FROM ids
)
SELECT * FROM f WHERE NOT (in_runs AND has_stages AND has_jobs AND has_timings)
