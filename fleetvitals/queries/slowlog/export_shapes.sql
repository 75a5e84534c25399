SELECT instance, week, source_file, max(row_no) AS records, list(DISTINCT column_name) AS names,
       list(DISTINCT value) FILTER (column_name = 'dataset' AND value IS NOT NULL) AS stated
FROM slowlog_export_scan
GROUP BY ALL
