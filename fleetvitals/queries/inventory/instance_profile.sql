SELECT instance, week, deployment_type,
       coalesce(a['DB identifier'], a['DB name']) AS db_identifier,
       a['DB name'] AS db_name,
       a['Role (Primary/Replica)'] AS role,
       a['Engine'] AS engine,
       a['Engine version'] AS engine_version,
       a['RDS Extended Support (Enabled/Disabled)'] AS extended_support_enabled,
       a['Auto minor version upgrade (Yes/No)'] AS auto_minor_version_upgrade,
       a['Instance class'] AS instance_class,
       localized{sized['vCPU']} AS vcpu,
       localized{sized['RAM (GiB)']} AS ram_gib,
       localized{serverless['Min ACU']} AS min_acu,
       localized{serverless['Max ACU']} AS max_acu,
       rds['Storage type (gp3/gp2/io1)'] AS storage_type,
       localized{rds['Allocated storage (GiB)']} AS allocated_storage_gib,
       localized{rds['Provisioned IOPS']} AS provisioned_iops,
       localized{rds['Storage throughput (MiB/s)']} AS storage_throughput_mib,
       rds['Storage autoscaling (Enabled/Disabled)'] AS storage_autoscaling,
       localized{rds['Max storage threshold (GiB)']} AS max_storage_threshold_gib,
       rds['DB parameter group'] AS db_parameter_group,
       rds['Option group'] AS option_group,
       aurora['DB cluster parameter group'] AS db_cluster_parameter_group,
       aurora['DB instance parameter group'] AS db_instance_parameter_group,
       a['Master username'] AS master_username,
       a['Publicly accessible (Yes/No)'] AS publicly_accessible,
       a['Deletion protection (Enabled/Disabled)'] AS deletion_protection,
       try_cast(trunc(localized{a['Backup retention (days)']}) AS INT) AS backup_retention_days,
       a['Monitoring type (Database Insights)'] AS monitoring_type,
       a['Performance Insights enabled (Yes/No)'] AS performance_insights_enabled,
       try_cast(trunc(localized{a['Performance Insights retention (days)']}) AS INT)
           AS performance_insights_retention_days,
       a['Enhanced Monitoring (Enabled/Disabled)'] AS enhanced_monitoring_enabled,
       try_cast(trunc(localized{a['Enhanced Monitoring interval (sec)']}) AS INT) AS enhanced_monitoring_interval_sec,
       a['Logs exported to CloudWatch (slow/audit/error/general)'] AS logs_exported_cloudwatch
FROM (
    SELECT *, if(deployment_type = 'rds_mysql_community', a, NULL) AS rds,
           if(deployment_type <> 'rds_mysql_community', a, NULL) AS aurora,
           if(deployment_type = 'aurora_serverless_v2', a, NULL) AS serverless,
           if(deployment_type <> 'aurora_serverless_v2', a, NULL) AS sized
    FROM attribute_maps
)
