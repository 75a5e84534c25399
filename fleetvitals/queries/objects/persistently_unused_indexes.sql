WITH listed AS (
    SELECT instance, week, cells[1] AS db, cells[2] AS table_name, cells[3] AS index_name, numbers[4] AS size,
           count(DISTINCT week) OVER (PARTITION BY instance) AS observed,
           max(week) OVER (PARTITION BY instance) AS latest
    FROM object_records
    WHERE dataset = 'unused_indexes' AND cells[1] IS NOT NULL AND cells[2] IS NOT NULL AND cells[3] IS NOT NULL
)
SELECT instance, db, table_name, index_name, observed AS weeks_seen, latest AS last_week,
       max(size) FILTER (week = latest) AS approx_index_mb
FROM listed
GROUP BY ALL
HAVING observed >= 2 AND count(DISTINCT week) = observed
