SELECT instance, week, whole{spaced{facts.value}} AS max_connections, ts AS peak_ts, peak.value AS peak_connections,
       100 * peak.value / nullif(max_connections, 0) AS used_pct
FROM metric_peaks AS peak JOIN instance_facts_unpivot AS facts USING (instance, week)
WHERE metric = 'DatabaseConnections' AND direction = 'max' AND rank = 1 AND fact = 'max_connections'
  AND max_connections > 0
