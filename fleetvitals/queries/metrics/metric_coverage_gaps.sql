WITH expected AS (
    SELECT *, unnest(
        ['CPUUtilization', 'DBLoadRelativeToNumVCPUs', 'DatabaseConnections', 'FreeableMemory', 'ReadLatency',
         'WriteLatency']
        || if(is_rds, ['FreeStorageSpace_Minimum', 'ReadIOPS', 'WriteIOPS', 'TotalIOPS'], [])
        || if(is_serverless, ['ServerlessDatabaseCapacity', 'ACUUtilization'], [])
    ) AS metric
    FROM engine_mode JOIN reported_metrics USING (instance, week)
)
SELECT instance, week, metric
FROM expected
WHERE NOT if(metric = 'TotalIOPS', has_total, list_contains(reported, metric))
