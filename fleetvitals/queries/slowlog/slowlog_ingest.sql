WITH records AS (
    SELECT instance, week, source_file, row_no, dataset, map(list(column_name), list(value)) AS cell
    FROM slowlog_export_scan JOIN slowlog_manifest USING (instance, week, source_file)
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT instance, week, source_file, row_no, dataset,
       [cell[n] FOR n IN ['statement', 'stmt', 'hc_stmt', 'hc_stmt_txt'] IF map_contains(cell, n)][1] AS statement,
       [cell[n] FOR n IN ['db_user', 'user', 'hc_user'] IF map_contains(cell, n)][1] AS db_user,
       [cell[n] FOR n IN ['src_ip', 'srcip', 'hc_srcip', 'client_ip', 'src_ip_addr'] IF map_contains(cell, n)][1]
           AS src_ip,
       whole{spaced{cell['calls']}} AS calls,
       spaced{cell['total_query_time_s']} AS total_query_time_s,
       spaced{cell['avg_query_time_s']} AS avg_query_time_s,
       spaced{cell['worst_query_time_s']} AS worst_query_time_s,
       spaced{cell['total_time_s']} AS total_time_s,
       spaced{cell['avg_time_s']} AS avg_time_s,
       spaced{cell['p95_time_s']} AS p95_time_s,
       spaced{cell['worst_time_s']} AS worst_time_s,
       spaced{cell['total_lock_time_s']} AS total_lock_time_s,
       spaced{cell['avg_lock_time_s']} AS avg_lock_time_s,
       spaced{cell['worst_lock_time_s']} AS worst_lock_time_s,
       whole{spaced{cell['total_rows_examined']}} AS total_rows_examined,
       spaced{cell['avg_rows_examined']} AS avg_rows_examined,
       whole{spaced{cell['worst_rows_examined']}} AS worst_rows_examined
FROM records
