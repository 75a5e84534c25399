WITH findings AS (
    SELECT instance, week, severity FROM metric_findings
    UNION ALL
    SELECT instance, week, severity FROM object_findings
), tallies AS (
    SELECT instance, week, count(*) FILTER (severity = 'WARNING') AS warnings,
           count(*) FILTER (severity = 'INFO') AS notes
    FROM findings
    GROUP BY ALL
), layers AS (
    SELECT instance, week,
           (instance, week) IN (SELECT (instance, week) FROM inventory_rows) AS has_inventory,
           (instance, week) IN (SELECT (instance, week) FROM metric_samples) AS has_metrics,
           (instance, week) IN (SELECT (instance, week) FROM object_lines) AS has_objects,
           (instance, week) IN (SELECT (instance, week) FROM slowlog_summaries) AS has_slowlog
    FROM accepted_runs
)
SELECT layers.*,
       concat_ws(',', if(has_inventory, NULL, '0'), if(has_metrics, NULL, 'A'), if(has_objects, NULL, 'B'),
                 if(has_slowlog, NULL, 'C')) AS missing_layers,
       level AS lifecycle_level, coalesce(warnings, 0) AS warning_count, coalesce(notes, 0) AS info_count,
       CASE WHEN level = 'CRITICAL' THEN 'CRITICAL' WHEN level = 'WARNING' OR warnings > 0 THEN 'WARNING'
            WHEN notes > 0 THEN 'INFO' ELSE 'OK' END AS worst_severity
FROM layers LEFT JOIN lifecycle_advice USING (instance, week) LEFT JOIN tallies USING (instance, week)
