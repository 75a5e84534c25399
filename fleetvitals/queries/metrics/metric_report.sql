WITH spans AS (
    SELECT instance, week, count(*) AS times, min(ts) AS first_ts, max(ts) AS last_ts FROM metric_pivot GROUP BY ALL
), figures AS (
    SELECT instance, week, map(list(metric), list(metric_kpis)) AS kpi FROM metric_kpis GROUP BY ALL
), fired AS (
    SELECT instance, week, string_agg(rule_id, ',' ORDER BY rule_order) AS rules FROM metric_findings GROUP BY ALL
), gaps AS (
    SELECT instance, week, string_agg(metric, ',' ORDER BY metric) AS missing FROM metric_coverage_gaps GROUP BY ALL
), peaks AS (
    SELECT instance, week, ts AS cpu_peak_ts FROM peak_snapshots WHERE event = 'cpu' AND rank = 1
)
SELECT instance, week, CASE WHEN is_rds THEN 'rds' WHEN is_aurora THEN 'aurora' ELSE 'unknown' END AS engine,
       coalesce(times, 0) AS sample_times, first_ts, last_ts,
       kpi['CPUUtilization'].p95_value AS cpu_p95, kpi['CPUUtilization'].max_value AS cpu_max,
       kpi['DBLoadRelativeToNumVCPUs'].p95_value AS load_p95, kpi['MemFreePct'].min_value AS mem_free_pct_min,
       kpi['StorageFreePct'].min_value AS storage_free_pct_min, kpi['TotalIOPS'].p95_value AS total_iops_p95,
       cpu_peak_ts, coalesce(rules, '') AS findings, coalesce(missing, '') AS missing_metrics
FROM engine_mode
JOIN reported_metrics USING (instance, week)
LEFT JOIN spans USING (instance, week)
LEFT JOIN figures USING (instance, week)
LEFT JOIN fired USING (instance, week)
LEFT JOIN gaps USING (instance, week)
LEFT JOIN peaks USING (instance, week)
