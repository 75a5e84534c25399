WITH runs AS (
    SELECT instance, week, deployment_type, fields, deployment_type = 'aurora_serverless_v2' AS serverless,
           fields['Enhanced Monitoring (Enabled/Disabled)'] = 'No' AS unmonitored
    FROM sheet_fields JOIN deployment_classify USING (instance, week)
), named AS (
    SELECT *, unnest(list_distinct(list_concat(
        map_keys(fields), ['Engine', 'DB name', 'DB identifier'],
        if(unmonitored, ['Enhanced Monitoring interval (sec)'], []), if(serverless, ['Min ACU', 'Max ACU'], [])
    ))) AS field
    FROM runs
)
SELECT instance, week, field,
       row_number() OVER (PARTITION BY instance, week ORDER BY lower(field), field)::INT AS list_no,
       CASE WHEN field = 'Engine' AND fields[field] IS NULL
            THEN if(deployment_type LIKE 'aurora%', 'Aurora MySQL (aurora-mysql)', 'MySQL Community')
            WHEN field = 'Enhanced Monitoring interval (sec)' AND unmonitored THEN NULL
            WHEN field = 'Instance class' AND serverless THEN 'db.serverless'
            WHEN field IN ('Min ACU', 'Max ACU') AND serverless THEN replace(fields[field], ',', '.')
            ELSE fields[field] END AS value
FROM named
