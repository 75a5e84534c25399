WITH allowed AS (
    SELECT instance, week, hint, unnest(
        ['CPUUtilization', 'DBLoadRelativeToNumVCPUs', 'DatabaseConnections', 'FreeableMemory',
         'FreeStorageSpace_Minimum', 'ReadLatency', 'WriteLatency', 'ReadIOPS', 'WriteIOPS']
        || if(hint LIKE '%aurora%' AND hint LIKE '%serverless%', ['ServerlessDatabaseCapacity', 'ACUUtilization'], [])
    ) AS metric
    FROM accepted_runs SEMI JOIN metric_samples USING (instance, week)
)
SELECT instance, week, metric, coalesce(n, 0) AS datapoints,
       metric IN ('CPUUtilization', 'DBLoadRelativeToNumVCPUs', 'DatabaseConnections', 'FreeableMemory')
           OR (metric = 'FreeStorageSpace_Minimum' AND hint NOT LIKE '%aurora%') AS required,
       required AND n IS NULL AS missing_required
FROM allowed
LEFT JOIN (SELECT instance, week, metric, count(*) AS n FROM metric_samples GROUP BY ALL) USING (instance, week, metric)
