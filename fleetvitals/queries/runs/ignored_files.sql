WITH placed AS (
    SELECT path, utc{modified_at} AS modified_at,
           regexp_matches(path, '/layer(0/inputs/[^/]+/layer0_inventory\.csv|[AC]/inputs/[^/]+/[^/]*\.csv'
                                || '|B/inputs/[^/]+/[^/]*\.tsv|A/collected/[^/]+/cloudwatch_wide\.csv)$')
           AND regexp_matches(path, '/\d{4}-\d\d-\d\d/[^/]+$') AS fits,
           if(fits, array_to_string(string_split(path, '/')[:-5], '/'), NULL) AS instance,
           if(fits, try_cast(string_split(path, '/')[-2] AS DATE), NULL) AS week
    FROM input_files
)
SELECT path, instance, week,
       CASE WHEN week IS NULL THEN 'stray' WHEN status IS NULL THEN 'no_config'
            WHEN status = 'duplicate' THEN 'duplicate_config' ELSE 'unread_sheet' END AS reason,
       modified_at
FROM placed LEFT JOIN (SELECT DISTINCT instance, week, status FROM run_config_validation) USING (instance, week)
WHERE status IS DISTINCT FROM 'accepted' OR string_split(path, '/')[-3] = 'collected'
