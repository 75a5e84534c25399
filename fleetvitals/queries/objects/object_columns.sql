SELECT * FROM (VALUES
    ('instance_facts', ['collected_at', 'hostname', 'server_uuid', 'server_id', 'version', 'version_comment',
                        'read_only', 'super_read_only', 'max_connections', 'innodb_buffer_pool_size_bytes',
                        'innodb_log_file_size_bytes', 'innodb_flush_log_at_trx_commit', 'sync_binlog']),
    ('db_sizes', ['db', 'size_mb', 'size_gb']),
    ('top_tables', ['db', 'table_name', 'engine', 'table_rows', 'total_mb', 'data_mb', 'index_mb']),
    ('top_indexes', ['db', 'table_name', 'index_name', 'pages', 'approx_index_mb']),
    ('table_fragmentation', ['db', 'table_name', 'engine', 'data_free_mb', 'total_mb', 'free_pct']),
    ('unused_indexes', ['db', 'table_name', 'index_name', 'approx_index_mb']),
    ('table_scans', ['db', 'table_name', 'rows_full_scanned', 'latency']),
    ('top_indexes_by_tables', ['db', 'table_name', 'index_count', 'index_names'])
) AS datasets (dataset, names)
