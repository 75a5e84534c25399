SELECT instance, week, source_file,
       CASE WHEN len(stated) = 1 THEN stated[1]
            WHEN 'calls' NOT IN names THEN NULL
            WHEN of_statements AND list_has_all(names, ['total_time_s', 'avg_time_s', 'p95_time_s', 'worst_time_s'])
            THEN 'top_sql_calls'
            WHEN of_statements AND list_has_all(names, ['total_query_time_s', 'worst_query_time_s'])
            THEN 'top_sql_total_time'
            WHEN of_statements AND 'total_lock_time_s' IN names THEN 'top_sql_lock_total'
            WHEN of_statements AND 'worst_query_time_s' IN names THEN 'top_sql_worst_single'
            WHEN of_statements AND 'total_rows_examined' IN names THEN 'top_sql_rows_examined'
            WHEN 'total_query_time_s' NOT IN names THEN NULL
            WHEN list_has_any(names, ['db_user', 'user', 'hc_user']) THEN 'top_users_total_time'
            WHEN list_has_any(names, ['src_ip', 'srcip', 'hc_srcip', 'client_ip', 'src_ip_addr'])
            THEN 'top_srcip_total_time' END AS dataset,
       CASE WHEN len(stated) = 1 THEN 'column' WHEN dataset IS NOT NULL THEN 'header' END AS matched_by,
       records AS row_count
FROM (
    SELECT *, list_has_any(names, ['statement', 'stmt', 'hc_stmt', 'hc_stmt_txt']) AS of_statements
    FROM export_shapes
)
