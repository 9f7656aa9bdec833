-- The slowest step row per run; ties to the smallest stage name, then the smallest seq.
SELECT run_id, stage, seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seconds DESC, stage, seq) AS rn
  FROM stage_timings
) WHERE rn = 1
