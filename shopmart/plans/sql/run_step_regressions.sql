WITH last AS (
  SELECT run_id, stage, arg_max(seconds, seq) AS seconds FROM stage_timings GROUP BY run_id, stage
), known AS (SELECT last.*, experiment, multiply FROM last JOIN runs USING (run_id)),
medians AS (
  SELECT experiment, stage, median(seconds) AS median_seconds FROM known GROUP BY experiment, stage
)
SELECT run_id, stage, experiment, multiply, seconds, median_seconds
FROM known JOIN medians USING (experiment, stage)
WHERE CAST(seconds AS DECIMAL(20, 3)) > 2 * CAST(median_seconds AS DECIMAL(20, 3))
