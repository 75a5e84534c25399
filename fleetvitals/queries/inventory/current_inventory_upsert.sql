SELECT instance, week, min(week) OVER own AS first_week, count(*) OVER own AS weeks_seen, deployment_type,
       engine_version, instance_class, vcpu, ram_gib, allocated_storage_gib, publicly_accessible, backup_retention_days
FROM instance_profile
WINDOW own AS (PARTITION BY instance)
QUALIFY week = max(week) OVER own
