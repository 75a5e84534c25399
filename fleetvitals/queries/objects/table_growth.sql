WITH sizes AS (
    SELECT instance, cells[1] AS db, cells[2] AS table_name, week, max(numbers[5]) AS size
    FROM object_records
    WHERE dataset = 'top_tables' AND db IS NOT NULL AND table_name IS NOT NULL AND numbers[5] IS NOT NULL
    GROUP BY ALL
)
SELECT instance, db, table_name, count(*) AS weeks_seen, min(week) AS first_week, max(week) AS last_week,
       arg_min(size, week) AS first_mb, arg_max(size, week) AS last_mb,
       (last_mb - first_mb) * 7 / (last_week - first_week) AS growth_mb_per_week,
       last_mb / nullif(first_mb, 0) AS growth_ratio
FROM sizes
GROUP BY instance, db, table_name
HAVING weeks_seen >= 2
