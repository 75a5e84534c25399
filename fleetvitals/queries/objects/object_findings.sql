WITH judged AS (
    SELECT instance, week, 'fragmentation' AS rule_id, quantile_cont(numbers[6], 0.95) AS observed,
           count(numbers[6]) AS values_seen
    FROM object_records WHERE dataset = 'table_fragmentation' GROUP BY ALL
    UNION ALL
    SELECT instance, week, 'many_indexes', max(numbers[3]), count(numbers[3])
    FROM object_records WHERE dataset = 'top_indexes_by_tables' GROUP BY ALL
)
SELECT instance, week, rule_id, 'WARNING' AS severity, observed, values_seen
FROM judged
WHERE round(observed, 9) >= 20
