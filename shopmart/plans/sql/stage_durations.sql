-- Per run: stages that ran, total and longest stage duration, tasks completed.
SELECT run_id,
       count(*) FILTER (WHERE submitted_at IS NOT NULL) AS stages_run,
       coalesce(sum(epoch_us(completed_at) - epoch_us(submitted_at)) / 1e6, 0.0) AS total_stage_seconds,
       max(epoch_us(completed_at) - epoch_us(submitted_at)) / 1e6 AS longest_stage_seconds,
       sum(num_complete_tasks) AS tasks_completed
FROM run_stages GROUP BY run_id
