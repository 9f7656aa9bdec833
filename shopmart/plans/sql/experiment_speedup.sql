-- Plain against optimized mean run time per worker count and replication factor.
SELECT nodes, multiply,
       count(*) FILTER (WHERE NOT optimized) AS plain_runs,
       count(*) FILTER (WHERE optimized) AS optimized_runs,
       avg(execution_time_sec) FILTER (WHERE NOT optimized) AS plain_mean_sec,
       avg(execution_time_sec) FILTER (WHERE optimized) AS optimized_mean_sec,
       avg(execution_time_sec) FILTER (WHERE NOT optimized)
         / avg(execution_time_sec) FILTER (WHERE optimized) AS speedup
FROM runs WHERE multiply IS NOT NULL GROUP BY nodes, multiply
