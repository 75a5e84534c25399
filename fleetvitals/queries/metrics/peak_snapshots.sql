SELECT instance, week, if(metric = 'CPUUtilization', 'cpu', 'load') AS event, rank, ts, cpu_utilization AS cpu_pct,
       db_load_relative_to_num_vcpus AS db_load, database_connections AS connections, total_iops,
       read_latency * 1000 AS read_latency_ms, write_latency * 1000 AS write_latency_ms, mem_free_pct, storage_free_pct
FROM metric_peaks
SEMI JOIN accepted_runs USING (instance, week)
JOIN metric_pivot USING (instance, week, ts)
LEFT JOIN memory_headroom USING (instance, week, ts)
LEFT JOIN storage_headroom USING (instance, week, ts)
WHERE direction = 'max' AND metric IN ('CPUUtilization', 'DBLoadRelativeToNumVCPUs')
