WITH figures AS (
    SELECT instance, week, map(list(metric), list(min_value)) AS low, map(list(metric), list(p95_value)) AS p95,
           map(list(metric), list(max_value)) AS high
    FROM metric_kpis
    GROUP BY ALL
), runs AS (
    SELECT *, p95['CPUUtilization'] AS cpu, round(p95['DBLoadRelativeToNumVCPUs'], 9) >= 1 AS queueing,
           if(max_storage_threshold_gib > 0, 100 * low['StorageFreeGiB'] / max_storage_threshold_gib, NULL)
               AS of_ceiling,
           if(provisioned_iops > 0, 100 * p95['TotalIOPS'] / provisioned_iops, NULL) AS of_iops
    FROM engine_mode
    JOIN reported_metrics USING (instance, week)
    LEFT JOIN instance_profile USING (instance, week)
    LEFT JOIN figures USING (instance, week)
), rules AS (
    SELECT instance, week, unnest(range(1, 16))::INT AS rule_order, unnest([
        ('cpu_high', round(cpu, 9) >= 70, cpu),
        ('cpu_spike', round(high['CPUUtilization'], 9) >= 90, high['CPUUtilization']),
        ('load_high', queueing, p95['DBLoadRelativeToNumVCPUs']),
        ('vcpu_context', vcpu <> 0 AND 'DBLoadRelativeToNumVCPUs' IN reported, vcpu),
        ('connections_high', round(high['DatabaseConnections'], 9) >= 2000, high['DatabaseConnections']),
        ('memory_low', round(low['MemFreePct'], 9) <= 10, low['MemFreePct']),
        ('ram_unknown', 'FreeableMemory' IN reported AND coalesce(ram_gib, 0) = 0 AND NOT is_aurora, NULL),
        ('storage_low', allocated_storage_gib > 0 AND round(low['StorageFreePct'], 9) <= 15, low['StorageFreePct']),
        ('storage_low_vs_max', round(of_ceiling, 9) <= 10, of_ceiling),
        ('allocation_unknown',
         is_rds AND 'FreeStorageSpace_Minimum' IN reported AND coalesce(allocated_storage_gib, 0) = 0, NULL),
        ('iops_high', round(of_iops, 9) >= 80, of_iops),
        ('read_latency_high', round(p95['ReadLatency'], 9) >= 20, p95['ReadLatency']),
        ('write_latency_high', round(p95['WriteLatency'], 9) >= 20, p95['WriteLatency']),
        ('cpu_saturation', round(cpu, 9) >= 70 AND queueing, cpu),
        ('wait_bound', round(cpu, 9) < 60 AND queueing, cpu)
    ]::STRUCT(rule_id VARCHAR, fires BOOLEAN, observed DOUBLE)[], recursive := true)
    FROM runs
)
SELECT instance, week, rule_id, rule_order, if(rule_order IN (4, 7, 10), 'INFO', 'WARNING') AS severity, observed
FROM rules
WHERE fires
