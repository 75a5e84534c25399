WITH listed AS (
    SELECT instance, week, source_file, row_no, filled{statement} AS statement, whole{spaced{calls}} AS calls,
           spaced{total_time_s} AS total_time_s, spaced{avg_time_s} AS avg_time_s, spaced{p95_time_s} AS p95_time_s,
           spaced{worst_time_s} AS worst_time_s, spaced{avg_rows_examined} AS avg_rows_examined
    FROM slowlog_summaries
    WHERE dataset = 'top_sql_calls'
)
SELECT instance, week,
       row_number() OVER (
           PARTITION BY instance, week ORDER BY calls DESC, statement, source_file, row_no
       )::INT AS rank,
       * EXCLUDE (instance, week, source_file, row_no)
FROM listed
