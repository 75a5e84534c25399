-- In place of inventory_rows: inventory_scan
WITH headers AS (
    SELECT DISTINCT instance, week, header FROM csv_records WHERE layer = '0' AND row_no > 0
), sheets AS (
    SELECT instance, week,
           CASE WHEN len(string_split(content, '"')) % 2 = 0 THEN 'unreadable'
                WHEN header IS NULL THEN 'empty'
                WHEN list_has_all(header, ['secao', 'campo', 'primary']) THEN 'ok'
                ELSE 'missing_columns' END AS status
    FROM landed_files LEFT JOIN headers USING (instance, week)
    WHERE layer = '0'
)
SELECT instance, week, status, sheet_rows, deployment_type, minor_key, major_key, db_identifier, engine, vcpu, ram_gib,
       allocated_storage_gib, minor_days, major_days, warning_level, warning_reasons
FROM sheets
LEFT JOIN (SELECT instance, week, count(*) AS sheet_rows FROM inventory_complete GROUP BY ALL) USING (instance, week)
LEFT JOIN instance_profile USING (instance, week)
LEFT JOIN support_lookup USING (instance, week)
LEFT JOIN lifecycle_alerts USING (instance, week)
