WITH listed AS (
    SELECT instance, week, line_no, cells[1] AS db, cells[2] AS table_name, cells[3] AS engine,
           numbers[4] AS data_free_mb, numbers[5] AS total_mb, numbers[6] AS free_pct
    FROM object_records
    WHERE dataset = 'table_fragmentation'
)
SELECT instance, week,
       row_number() OVER (
           PARTITION BY instance, week ORDER BY free_pct DESC, db, table_name, line_no
       )::INT AS rank,
       * EXCLUDE (instance, week, line_no)
FROM listed
QUALIFY rank <= 50
