WITH means AS (
    SELECT instance, week, coalesce(resource_id, '') AS resource_id, ts,
           avg(value) FILTER (metric = 'ReadIOPS') AS reads, avg(value) FILTER (metric = 'WriteIOPS') AS writes
    FROM samples
    WHERE metric IN ('ReadIOPS', 'WriteIOPS') AND value IS NOT NULL
    GROUP BY ALL
)
SELECT instance, week, resource_id, ts, 'TotalIOPS' AS metric, 'DERIVADO' AS stat, 'DERIVED' AS source_file,
       coalesce(reads, 0) + coalesce(writes, 0) AS value
FROM means
WINDOW run AS (PARTITION BY instance, week)
QUALIFY count(reads) OVER run > 0 AND count(writes) OVER run > 0
