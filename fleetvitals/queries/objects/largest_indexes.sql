WITH listed AS (
    SELECT instance, week, line_no, cells[1] AS db, cells[2] AS table_name, cells[3] AS index_name,
           whole{numbers[4]} AS pages, numbers[5] AS approx_index_mb
    FROM object_records
    WHERE dataset = 'top_indexes'
)
SELECT instance, week,
       row_number() OVER (
           PARTITION BY instance, week ORDER BY approx_index_mb DESC, db, table_name, index_name, line_no
       )::INT AS rank,
       * EXCLUDE (instance, week, line_no)
FROM listed
QUALIFY rank <= 10
