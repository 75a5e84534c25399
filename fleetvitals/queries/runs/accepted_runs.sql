SELECT instance, week, lower(coalesce(engine_hint, '')) AS hint, tz_offset_hours
FROM run_config_validation
WHERE status = 'accepted'
