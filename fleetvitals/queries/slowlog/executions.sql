SELECT DISTINCT ON (execution_id) * REPLACE (
    utc{ts} AS ts, finite{query_time_s} AS query_time_s, finite{lock_time_s} AS lock_time_s
)
FROM slow_executions
