WITH wide AS (
    SELECT instance, week, ts,
           max(value) FILTER (metric = 'CPUUtilization') AS cpu_utilization,
           max(value) FILTER (metric = 'DBLoadRelativeToNumVCPUs') AS db_load_relative_to_num_vcpus,
           max(value) FILTER (metric = 'DatabaseConnections') AS database_connections,
           max(value) FILTER (metric = 'FreeableMemory') AS freeable_memory,
           max(value) FILTER (metric = 'FreeStorageSpace_Minimum') AS free_storage_space_minimum,
           max(value) FILTER (metric = 'ReadLatency') AS read_latency,
           max(value) FILTER (metric = 'WriteLatency') AS write_latency,
           max(value) FILTER (metric = 'ReadIOPS') AS read_iops,
           max(value) FILTER (metric = 'WriteIOPS') AS write_iops,
           max(value) FILTER (metric = 'ServerlessDatabaseCapacity') AS serverless_database_capacity,
           max(value) FILTER (metric = 'ACUUtilization') AS acu_utilization
    FROM metric_points
    GROUP BY ALL
)
SELECT wide.*, if(has_total, coalesce(read_iops, 0) + coalesce(write_iops, 0), NULL) AS total_iops
FROM (SELECT * FROM wide WHERE list_count(list_value(*COLUMNS(* EXCLUDE (instance, week, ts)))) > 0) AS wide
JOIN reported_metrics USING (instance, week)
