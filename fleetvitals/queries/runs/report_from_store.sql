-- In place of inventory_rows: inventory_scan
-- In place of metric_samples: landed_samples
-- In place of object_lines: landed_object_lines
WITH written AS (
    SELECT instance, week, 'inventory_report' AS report FROM inventory_report
    UNION ALL SELECT instance, week, 'metric_kpis' FROM metric_kpis
    UNION ALL SELECT instance, week, 'metric_findings' FROM metric_findings
    UNION ALL SELECT instance, week, 'metric_coverage_gaps' FROM metric_coverage_gaps
    UNION ALL SELECT instance, week, 'peak_snapshots' FROM peak_snapshots
    UNION ALL SELECT instance, week, 'object_report' FROM object_report
    UNION ALL SELECT instance, week, 'instance_facts_unpivot' FROM instance_facts_unpivot
    UNION ALL SELECT instance, week, 'object_findings' FROM object_findings
    UNION ALL SELECT instance, week, 'slowlog_report' FROM slowlog_ingest
), expected AS (
    SELECT DISTINCT instance, week,
           unnest(['inventory_report', 'metric_kpis', 'metric_findings', 'metric_coverage_gaps', 'peak_snapshots',
                   'object_report', 'instance_facts_unpivot', 'object_findings', 'slowlog_report',
                   'slowlog_coverage_gaps']) AS report
    FROM landed_files
)
SELECT instance, week, report,
       if(report = 'slowlog_coverage_gaps', 7 - coalesce(datasets, 0), coalesce(counted, 0)) AS row_count
FROM expected
LEFT JOIN (SELECT *, count(*) AS counted FROM written GROUP BY ALL) USING (instance, week, report)
LEFT JOIN (SELECT instance, week, count(DISTINCT dataset) AS datasets FROM slowlog_ingest GROUP BY ALL)
    USING (instance, week)
