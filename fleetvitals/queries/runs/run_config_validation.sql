SELECT *,
       CASE WHEN week IS NULL THEN 'no_week'
            WHEN count(*) OVER (PARTITION BY instance, week) > 1 THEN 'duplicate'
            ELSE 'accepted' END AS status
FROM (
    SELECT config_path, coalesce(filled{instance}, split_part(config_path, '/', 1)) AS instance, week,
           filled{engine_hint} AS engine_hint, coalesce(tz_offset_hours, -3) AS tz_offset_hours
    FROM run_configs
)
