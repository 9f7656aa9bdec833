-- Stages with at least one failed attempt, their final status and whether a retry recovered.
SELECT run_id, stage_id, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_attempts,
       arg_max(status, attempt_id) AS final_status,
       arg_max(status, attempt_id) = 'COMPLETE' AS recovered
FROM run_stages GROUP BY run_id, stage_id
HAVING count(*) FILTER (WHERE status = 'FAILED') > 0
