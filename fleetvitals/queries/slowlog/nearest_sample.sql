SELECT execution_id, instance, week, execution.ts, reading.ts AS sample_ts,
       (epoch_us(reading.ts) - epoch_us(execution.ts)) / 1e6 AS gap_s, cpu_utilization AS cpu_pct,
       db_load_relative_to_num_vcpus AS db_load, database_connections AS connections, total_iops
FROM executions AS execution JOIN metric_pivot AS reading USING (instance, week)
WHERE abs(gap_s) <= 300
QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY abs(gap_s), gap_s) = 1
