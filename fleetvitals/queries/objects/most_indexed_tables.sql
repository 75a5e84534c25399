WITH listed AS (
    SELECT instance, week, line_no, cells[1] AS db, cells[2] AS table_name, whole{numbers[3]} AS index_count,
           cells[4] AS index_names
    FROM object_records
    WHERE dataset = 'top_indexes_by_tables'
)
SELECT instance, week,
       row_number() OVER (
           PARTITION BY instance, week ORDER BY index_count DESC, db, table_name, line_no
       )::INT AS rank,
       * EXCLUDE (instance, week, line_no)
FROM listed
QUALIFY rank <= 50
