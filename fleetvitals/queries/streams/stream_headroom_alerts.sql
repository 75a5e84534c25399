WITH judged AS (
    SELECT instance, week, ts,
           CASE metric WHEN 'FreeableMemory' THEN 100 * (value / 2 ** 30) / nullif(ram_gib, 0)
                       WHEN 'FreeStorageSpace_Minimum' THEN 100 * (value / 2 ** 30) / nullif(allocated_storage_gib, 0)
                       ELSE value END AS observed,
           CASE WHEN metric = 'CPUUtilization' AND observed >= 90 THEN 'cpu_spike'
                WHEN metric = 'DatabaseConnections' AND observed >= 2000 THEN 'connections_high'
                WHEN metric = 'FreeableMemory' AND ram_gib > 0 AND observed <= 10 THEN 'memory_low'
                WHEN metric = 'FreeStorageSpace_Minimum' AND is_rds AND allocated_storage_gib > 0 AND observed <= 15
                THEN 'storage_low' END AS rule_id
    FROM samples JOIN engine_mode USING (instance, week) LEFT JOIN instance_profile USING (instance, week)
)
SELECT instance, week, rule_id, ts::DATE AS alert_day, count(DISTINCT ts) AS breach_times, min(ts) AS first_ts,
       max(ts) AS last_ts, if(rule_id IN ('cpu_spike', 'connections_high'), max(observed), min(observed)) AS worst
FROM judged
WHERE rule_id IS NOT NULL
GROUP BY instance, week, rule_id, alert_day
