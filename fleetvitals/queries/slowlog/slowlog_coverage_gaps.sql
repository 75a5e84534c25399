WITH expected AS (
    SELECT instance, week, unnest([
        'top_sql_total_time', 'top_sql_calls', 'top_sql_lock_total', 'top_sql_worst_single', 'top_sql_rows_examined',
        'top_users_total_time', 'top_srcip_total_time'
    ]) AS dataset
    FROM accepted_runs
)
SELECT *, (instance, week) NOT IN (SELECT (instance, week) FROM slowlog_summaries) AS layer_missing
FROM expected ANTI JOIN slowlog_summaries USING (instance, week, dataset)
