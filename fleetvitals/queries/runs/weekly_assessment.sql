-- In place of inventory_rows: inventory_scan
-- In place of metric_samples: landed_samples
-- In place of object_lines: landed_object_lines
WITH fired AS (
    SELECT instance, week, string_agg(rule_id, ',' ORDER BY rule_id) AS rules
    FROM (SELECT instance, week, rule_id FROM metric_findings
          UNION ALL SELECT instance, week, rule_id FROM object_findings)
    GROUP BY ALL
)
SELECT instance, week, deployment_type IS NOT NULL AS has_inventory, coalesce(a, 0) AS datapoints,
       coalesce(b, 0)::BIGINT AS object_rows, coalesce(c, 0) AS slowlog_rows, deployment_type, level AS lifecycle_level,
       coalesce(rules, '') AS findings
FROM (SELECT DISTINCT instance, week FROM landed_files)
LEFT JOIN deployment_classify USING (instance, week)
LEFT JOIN lifecycle_advice USING (instance, week)
LEFT JOIN fired USING (instance, week)
LEFT JOIN (SELECT instance, week, count(*) AS a FROM metric_ingest GROUP BY ALL) USING (instance, week)
LEFT JOIN (SELECT instance, week, sum(row_count) AS b FROM object_ingest GROUP BY ALL) USING (instance, week)
LEFT JOIN (SELECT instance, week, count(*) AS c FROM slowlog_ingest GROUP BY ALL) USING (instance, week)
