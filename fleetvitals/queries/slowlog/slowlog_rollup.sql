SELECT instance, week, dimension, coalesce(value, '') AS subject, count(*) AS calls,
       sum(query_time_s) AS total_query_time_s, avg(query_time_s) AS avg_query_time_s,
       quantile_cont(query_time_s, 0.95) AS p95_query_time_s, max(query_time_s) AS worst_query_time_s,
       sum(lock_time_s) AS total_lock_time_s, avg(lock_time_s) AS avg_lock_time_s,
       max(lock_time_s) AS worst_lock_time_s,
       sum(rows_examined)::BIGINT AS total_rows_examined, avg(rows_examined) AS avg_rows_examined,
       max(rows_examined) AS worst_rows_examined, sum(rows_sent)::BIGINT AS total_rows_sent
FROM executions UNPIVOT INCLUDE NULLS (value FOR dimension IN (statement, db_user, src_ip))
GROUP BY ALL
