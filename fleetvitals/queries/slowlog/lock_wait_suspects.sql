WITH running AS (
    SELECT *, epoch_us(ts)::HUGEINT AS ended, ended - floor(query_time_s * 1e6 + 0.5)::HUGEINT AS began
    FROM executions
    LEFT JOIN (SELECT execution_id, list(table_name) AS tables FROM used_tables GROUP BY ALL) USING (execution_id)
    WHERE query_time_s >= 0
), waits AS (
    SELECT * REPLACE (least(ended, began + floor(lock_time_s * 1e6 + 0.5)::HUGEINT) AS ended)
    FROM running
    WHERE lock_time_s >= 1
), blamed AS (
    SELECT waits.execution_id, other.execution_id AS suspect_id, other.statement AS suspect_statement,
           other.db_user AS suspect_user, count(*) OVER (PARTITION BY waits.execution_id) AS suspects,
           least(waits.ended, other.ended) - greatest(waits.began, other.began) AS shared
    FROM waits JOIN running AS other USING (instance)
    WHERE waits.execution_id <> other.execution_id AND shared > 0 AND list_has_any(waits.tables, other.tables)
    QUALIFY row_number() OVER (PARTITION BY waits.execution_id ORDER BY shared DESC, suspect_id) = 1
)
SELECT execution_id, instance, week, ts, lock_time_s, coalesce(suspects, 0) AS suspects, suspect_id, suspect_statement,
       suspect_user, shared / 1e6 AS overlap_s
FROM waits LEFT JOIN blamed USING (execution_id)
