WITH listed AS (
    SELECT instance, week, source_file, row_no, filled{statement} AS statement, whole{spaced{calls}} AS calls,
           spaced{total_query_time_s} AS total_query_time_s, spaced{avg_query_time_s} AS avg_query_time_s,
           spaced{worst_query_time_s} AS worst_query_time_s
    FROM slowlog_summaries
    WHERE dataset = 'top_sql_total_time'
)
SELECT instance, week,
       row_number() OVER (
           PARTITION BY instance, week ORDER BY total_query_time_s DESC, statement, source_file, row_no
       )::INT AS rank,
       * EXCLUDE (instance, week, source_file, row_no)
FROM listed
