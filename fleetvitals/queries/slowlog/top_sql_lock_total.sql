WITH listed AS (
    SELECT instance, week, source_file, row_no, filled{statement} AS statement, whole{spaced{calls}} AS calls,
           spaced{total_lock_time_s} AS total_lock_time_s, spaced{avg_lock_time_s} AS avg_lock_time_s,
           spaced{worst_lock_time_s} AS worst_lock_time_s
    FROM slowlog_summaries
    WHERE dataset = 'top_sql_lock_total'
)
SELECT instance, week,
       row_number() OVER (
           PARTITION BY instance, week ORDER BY total_lock_time_s DESC, statement, source_file, row_no
       )::INT AS rank,
       * EXCLUDE (instance, week, source_file, row_no)
FROM listed
