WITH hinted AS (
    SELECT instance, week,
           CASE WHEN contains(hint, 'aurora') THEN if(contains(hint, 'serverless'), 'aurora_serverless_v2', 'aurora')
                ELSE 'community' END AS ingest_mode,
           CASE WHEN regexp_matches(hint, 'aurora|community') THEN ingest_mode
                ELSE coalesce(deployment_type, '') END AS kind
    FROM accepted_runs LEFT JOIN deployment_classify USING (instance, week)
)
SELECT instance, week, ingest_mode, contains(kind, 'community') AS is_rds, contains(kind, 'aurora') AS is_aurora,
       contains(kind, 'serverless') AS is_serverless
FROM hinted
