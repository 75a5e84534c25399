SELECT instance, week, coalesce(statement, '') AS statement, count(*) AS calls, sum(query_time_s) AS total_query_time_s,
       avg(query_time_s) AS avg_query_time_s, max(query_time_s) AS worst_query_time_s,
       sum(lock_time_s) AS total_lock_time_s, sum(rows_examined)::BIGINT AS total_rows_examined, max(ts) AS last_ts
FROM executions
GROUP BY ALL
