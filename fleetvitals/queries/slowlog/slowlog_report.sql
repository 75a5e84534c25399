WITH listed AS (
    SELECT *,
           CASE dataset WHEN 'top_users_total_time' THEN db_user WHEN 'top_srcip_total_time' THEN src_ip
                        ELSE statement END AS subject,
           nullif(collapsed{subject}, '') AS one_line,
           CASE dataset WHEN 'top_sql_calls' THEN calls WHEN 'top_sql_lock_total' THEN total_lock_time_s
                        WHEN 'top_sql_worst_single' THEN worst_query_time_s
                        WHEN 'top_sql_rows_examined' THEN total_rows_examined ELSE total_query_time_s END AS headline
    FROM slowlog_summaries
    WHERE dataset IN ('top_sql_total_time', 'top_sql_calls', 'top_sql_lock_total', 'top_sql_worst_single',
                      'top_sql_rows_examined', 'top_users_total_time', 'top_srcip_total_time')
)
SELECT instance, week, dataset,
       row_number() OVER (PARTITION BY instance, week, dataset ORDER BY source_file, row_no)::INT AS list_no,
       regexp_replace(filled{subject}, '\r\n?', chr(10), 'g') AS full_text,
       if(length(one_line) > 800, left(one_line, 800) || ' …', one_line) AS preview,
       whole{spaced{calls}} AS calls, spaced{headline} AS measure
FROM listed
