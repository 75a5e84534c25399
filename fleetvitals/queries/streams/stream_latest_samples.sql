SELECT instance, coalesce(resource_id, '') AS resource_id, metric, ts, received_at, value
FROM samples
WHERE value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY instance, coalesce(resource_id, ''), metric ORDER BY ts DESC, received_at DESC, value DESC
) = 1
