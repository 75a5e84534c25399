SELECT instance, week, ts, ram_gib, value / 2 ** 30 AS mem_free_gib, 100 * mem_free_gib / ram_gib AS mem_free_pct
FROM metric_points JOIN instance_profile USING (instance, week)
WHERE metric = 'FreeableMemory' AND ram_gib <> 0
