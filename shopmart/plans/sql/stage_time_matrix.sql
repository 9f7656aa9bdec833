-- Run by step matrix of the last recorded seconds per step, 0 where a step is absent.
WITH last AS (
  SELECT run_id, stage, arg_max(seconds, seq) AS seconds FROM stage_timings GROUP BY run_id, stage
)
SELECT run_id,
  coalesce(max(seconds) FILTER (WHERE stage = '0_load_data'), 0.0) AS "0_load_data",
  coalesce(max(seconds) FILTER (WHERE stage = '0_optimization_overhead'), 0.0) AS "0_optimization_overhead",
  coalesce(max(seconds) FILTER (WHERE stage = '1_category_baseline'), 0.0) AS "1_category_baseline",
  coalesce(max(seconds) FILTER (WHERE stage = '2_user_profiling'), 0.0) AS "2_user_profiling",
  coalesce(max(seconds) FILTER (WHERE stage = '3_whale_products'), 0.0) AS "3_whale_products",
  coalesce(max(seconds) FILTER (WHERE stage = '4_window_ranking'), 0.0) AS "4_window_ranking",
  coalesce(max(seconds) FILTER (WHERE stage = '5_final_aggregation'), 0.0) AS "5_final_aggregation"
FROM last GROUP BY run_id
