WITH guesses AS (
    SELECT *, lower(trimmed{source_file[:-5]}) AS stem,
           'calls' IN names AND list_has_any(names, ['stmt', 'statement']) AS of_statements,
           CASE WHEN stem IN ('top_sql_total_time', 'top_sql_calls', 'top_sql_lock_total', 'top_sql_worst_single',
                              'top_sql_rows_examined', 'top_users_total_time', 'top_srcip_total_time') THEN stem
                WHEN stem IN ('top_sql_lock', 'top_sql_lock_total_time') THEN 'top_sql_lock_total'
                WHEN stem = 'top_sql_worst' THEN 'top_sql_worst_single'
                WHEN stem IN ('top_ips_total_time', 'top_hosts_total_time') THEN 'top_srcip_total_time' END AS by_name,
           CASE WHEN of_statements AND 'total_time_s' IN names THEN 'top_sql_calls'
                WHEN of_statements AND 'total_query_time_s' IN names THEN 'top_sql_total_time'
                WHEN of_statements AND 'total_lock_time_s' IN names THEN 'top_sql_lock_total'
                WHEN of_statements AND 'worst_query_time_s' IN names THEN 'top_sql_worst_single'
                WHEN of_statements AND 'total_rows_examined' IN names THEN 'top_sql_rows_examined'
                WHEN 'total_query_time_s' NOT IN names THEN NULL
                WHEN list_has_any(names, ['user', 'hc_user']) THEN 'top_users_total_time'
                WHEN list_has_any(names, ['srcip', 'hc_srcip']) THEN 'top_srcip_total_time' END AS by_header
    FROM export_shapes
)
SELECT instance, week, source_file,
       CASE WHEN records IS NULL THEN 'empty_or_unreadable'
            WHEN coalesce(by_name, by_header) IS NULL THEN 'unrecognized' ELSE 'ok' END AS status,
       coalesce(by_name, by_header) AS dataset,
       CASE WHEN by_name IS NOT NULL THEN 'name' WHEN by_header IS NOT NULL THEN 'header' END AS matched_by,
       coalesce(records, 0) AS row_count
FROM (SELECT instance, week, file_name AS source_file FROM landed_files WHERE layer = 'C')
LEFT JOIN guesses USING (instance, week, source_file)
