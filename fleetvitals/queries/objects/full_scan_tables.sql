WITH listed AS (
    SELECT instance, week, line_no, cells[1] AS db, cells[2] AS table_name, whole{numbers[3]} AS rows_full_scanned,
           cells[4] AS latency
    FROM object_records
    WHERE dataset = 'table_scans'
)
SELECT instance, week,
       row_number() OVER (
           PARTITION BY instance, week ORDER BY rows_full_scanned DESC, db, table_name, line_no
       )::INT AS rank,
       * EXCLUDE (instance, week, line_no)
FROM listed
QUALIFY rank <= 50
