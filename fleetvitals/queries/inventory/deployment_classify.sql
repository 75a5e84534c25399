WITH typed AS (
    SELECT instance, week, fields['Engine version'] AS version,
           CASE WHEN lower(fields['Instance class']) = 'db.serverless' THEN 'aurora_serverless_v2'
                WHEN hint IN ('aurora', 'aurora_mysql', 'aurora-mysql', 'aurora_serverless_v2', 'aurora_provisioned')
                     OR contains(lower(fields['Engine']), 'aurora') OR contains(lower(version), 'mysql_aurora')
                THEN 'aurora_provisioned'
                ELSE 'rds_mysql_community' END AS deployment_type,
           deployment_type LIKE 'aurora%' AS aurora,
           nullif(regexp_extract(version, 'mysql_aurora\.(\d+)\.(\d+)', 1), '') AS x,
           regexp_extract(version, 'mysql_aurora\.(\d+)\.(\d+)', 2) AS y
    FROM sheet_fields
)
SELECT instance, week, deployment_type, if(aurora, 'Aurora MySQL', 'RDS MySQL Community') AS engine_family,
       if(aurora, x || '.' || repeat('0', 2 - length(y)) || y, version) AS minor_key,
       if(aurora, 'Aurora MySQL ' || x, 'MySQL ' || nullif(regexp_extract(version, '^(\d+\.\d+)\.', 1), ''))
           AS major_key
FROM typed
