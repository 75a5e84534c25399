WITH series AS (
    SELECT instance, week, unnest([
        ('CPUUtilization', '%', 'CPUUtilization' IN reported, cpu_utilization),
        ('DBLoadRelativeToNumVCPUs', 'AAS/vCPU', 'DBLoadRelativeToNumVCPUs' IN reported, db_load_relative_to_num_vcpus),
        ('DatabaseConnections', 'connections', 'DatabaseConnections' IN reported, database_connections),
        ('FreeableMemory', 'GiB', 'FreeableMemory' IN reported, freeable_memory / 2 ** 30),
        ('ReadLatency', 'ms', 'ReadLatency' IN reported, read_latency * 1000),
        ('WriteLatency', 'ms', 'WriteLatency' IN reported, write_latency * 1000),
        ('TotalIOPS', 'IOPS', is_rds AND has_total, total_iops),
        ('ServerlessDatabaseCapacity', NULL, is_serverless AND 'ServerlessDatabaseCapacity' IN reported,
         serverless_database_capacity),
        ('ACUUtilization', NULL, is_serverless AND 'ACUUtilization' IN reported, acu_utilization),
        ('MemFreePct', '%', has_memory, mem_free_pct),
        ('StorageFreeGiB', 'GiB', has_storage, storage_free_gib),
        ('StorageFreePct', '%', has_storage, storage_free_pct),
        ('StorageUsedPct', '%', has_storage, storage_used_pct)
    ]::STRUCT(metric VARCHAR, unit VARCHAR, applies BOOLEAN, value DOUBLE)[], recursive := true)
    FROM (
        SELECT instance, week, reported, has_total, is_rds, is_serverless,
               ram_gib <> 0 AND 'FreeableMemory' IN reported AS has_memory,
               is_rds AND allocated_storage_gib <> 0 AND 'FreeStorageSpace_Minimum' IN reported AS has_storage
        FROM engine_mode JOIN reported_metrics USING (instance, week) LEFT JOIN instance_profile USING (instance, week)
    )
    LEFT JOIN metric_pivot USING (instance, week)
    LEFT JOIN memory_headroom USING (instance, week, ts)
    LEFT JOIN storage_headroom USING (instance, week, ts)
)
SELECT instance, week, metric, unit, count(value) AS points, min(value) AS min_value, avg(value) AS avg_value,
       quantile_cont(value, 0.95) AS p95_value, max(value) AS max_value
FROM series
WHERE applies
GROUP BY ALL
