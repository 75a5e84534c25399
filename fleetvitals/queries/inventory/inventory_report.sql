WITH texts AS (
    SELECT instance, week, CAST(COLUMNS(* EXCLUDE (instance, week)) AS VARCHAR)
    FROM instance_profile
    JOIN support_lookup USING (instance, week)
    JOIN (SELECT instance, week, level FROM lifecycle_advice) USING (instance, week)
), items AS (
    SELECT * FROM texts UNPIVOT INCLUDE NULLS (text FOR item IN (COLUMNS(* EXCLUDE (instance, week))))
)
SELECT instance, week,
       CASE WHEN item = 'level' THEN 'status'
            WHEN item IN ('deployment_type', 'db_identifier', 'db_name', 'role', 'engine', 'engine_version')
            THEN 'identity'
            WHEN item IN ('instance_class', 'vcpu', 'ram_gib', 'min_acu', 'max_acu') THEN 'compute'
            WHEN regexp_matches(item, 'storage|iops') THEN 'storage'
            WHEN item IN ('master_username', 'publicly_accessible', 'deletion_protection', 'backup_retention_days')
            THEN 'security'
            WHEN regexp_matches(item, 'monitoring|insights|logs') THEN 'observability'
            WHEN regexp_matches(item, '_group|auto_minor|extended_support') THEN 'groups'
            ELSE 'support' END AS section,
       item,
       CASE WHEN item = 'storage_type' AND deployment_type LIKE 'aurora%' THEN 'Aurora cluster volume (auto)'
            WHEN text IS NULL THEN NULL
            WHEN item = 'min_acu' THEN a['Min ACU']
            WHEN item = 'max_acu' THEN a['Max ACU']
            WHEN regexp_matches(item, 'vcpu|_gib|_iops|_mib')
            THEN trunc(try_cast(text AS DOUBLE))::VARCHAR::HUGEINT::VARCHAR
            ELSE text END AS value
FROM items JOIN attribute_maps USING (instance, week)
WHERE value IS NOT NULL
