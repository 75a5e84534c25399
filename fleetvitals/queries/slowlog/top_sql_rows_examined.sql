WITH listed AS (
    SELECT instance, week, source_file, row_no, filled{statement} AS statement, whole{spaced{calls}} AS calls,
           whole{spaced{total_rows_examined}} AS total_rows_examined,
           whole{spaced{worst_rows_examined}} AS worst_rows_examined, spaced{avg_rows_examined} AS avg_rows_examined,
           spaced{total_query_time_s} AS total_query_time_s
    FROM slowlog_summaries
    WHERE dataset = 'top_sql_rows_examined'
)
SELECT instance, week,
       row_number() OVER (
           PARTITION BY instance, week ORDER BY total_rows_examined DESC, statement, source_file, row_no
       )::INT AS rank,
       * EXCLUDE (instance, week, source_file, row_no)
FROM listed
