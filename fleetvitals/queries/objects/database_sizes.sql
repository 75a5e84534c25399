WITH listed AS (
    SELECT instance, week, line_no, cells[1] AS db, numbers[2] AS size_mb, numbers[3] AS size_gb
    FROM object_records
    WHERE dataset = 'db_sizes'
)
SELECT instance, week,
       row_number() OVER (
           PARTITION BY instance, week ORDER BY size_mb DESC, db, line_no
       )::INT AS rank,
       * EXCLUDE (instance, week, line_no)
FROM listed
QUALIFY rank <= 50
