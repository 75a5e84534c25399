WITH listed AS (
    SELECT instance, week, line_no, cells[1] AS db, cells[2] AS table_name, cells[3] AS engine,
           whole{numbers[4]} AS table_rows, numbers[5] AS total_mb, numbers[6] AS data_mb, numbers[7] AS index_mb
    FROM object_records
    WHERE dataset = 'top_tables'
)
SELECT instance, week,
       row_number() OVER (
           PARTITION BY instance, week ORDER BY total_mb DESC, db, table_name, line_no
       )::INT AS rank,
       * EXCLUDE (instance, week, line_no)
FROM listed
QUALIFY rank <= 10
