SELECT instance, week, other.metric, count(*) AS pairs,
       CASE WHEN pairs < 3 OR count(DISTINCT queue.value) = 1 OR count(DISTINCT other.value) = 1 THEN NULL
            WHEN abs(corr(queue.value, other.value)) < 1e-9 THEN 0
            ELSE corr(queue.value, other.value) END AS correlation
FROM metric_points AS queue JOIN metric_points AS other USING (instance, week, ts)
WHERE queue.metric = 'DBLoadRelativeToNumVCPUs'
  AND other.metric IN ('CPUUtilization', 'DatabaseConnections', 'ReadLatency', 'WriteLatency', 'ReadIOPS', 'WriteIOPS')
GROUP BY instance, week, other.metric
