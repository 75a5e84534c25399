SELECT instance, week, ts, value / 2 ** 30 AS storage_free_gib,
       greatest(allocated_storage_gib - storage_free_gib, 0) AS storage_used_gib,
       100 * storage_free_gib / allocated_storage_gib AS storage_free_pct, 100 - storage_free_pct AS storage_used_pct
FROM metric_points JOIN instance_profile USING (instance, week) JOIN engine_mode USING (instance, week)
WHERE metric = 'FreeStorageSpace_Minimum' AND is_rds AND allocated_storage_gib <> 0
