WITH levels AS (
    SELECT instance, week, max(p95_value) FILTER (metric = 'CPUUtilization') AS cpu_p95,
           max(p95_value) FILTER (metric = 'DBLoadRelativeToNumVCPUs') AS load_p95
    FROM metric_kpis
    GROUP BY ALL
), cases AS (
    SELECT instance, week, rule_id AS diagnosis, cpu_p95, load_p95, 1 AS rank
    FROM metric_findings JOIN levels USING (instance, week)
    WHERE rule_id IN ('cpu_saturation', 'wait_bound')
)
SELECT instance, week, diagnosis,
       row_number() OVER (PARTITION BY week ORDER BY round(load_p95, 9) DESC, instance)::INT AS priority,
       cpu_p95, load_p95, slowest.statement AS top_statement, slowest.total_query_time_s,
       locking.statement AS top_lock_statement, total_lock_time_s, db_user AS top_user,
       db AS scan_db, table_name AS scan_table, rows_full_scanned,
       (instance, week) IN (SELECT (instance, week) FROM object_findings WHERE rule_id = 'fragmentation') AS fragmented
FROM cases
LEFT JOIN top_sql_total_time AS slowest USING (instance, week, rank)
LEFT JOIN top_sql_lock_total AS locking USING (instance, week, rank)
LEFT JOIN top_users_total_time USING (instance, week, rank)
LEFT JOIN full_scan_tables USING (instance, week, rank)
