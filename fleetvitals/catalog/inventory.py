"""The fields of the hand-filled inventory sheet."""

from __future__ import annotations

from typing import NamedTuple

RDS = "rds_mysql_community"
PROVISIONED = "aurora_provisioned"
SERVERLESS = "aurora_serverless_v2"
AURORA = (PROVISIONED, SERVERLESS)
AURORA_FAMILY = "Aurora MySQL"
COMMUNITY_FAMILY = "RDS MySQL Community"


class Field(NamedTuple):
    column: str
    label: str
    section: str
    type: str = "string"
    only_for: tuple[str, ...] = ()


# Profile column, label as the sheets spell it, report section, type, and the deployments it is meaningful for.
FIELDS = (
    Field("db_identifier", "DB identifier", "identity"),
    Field("db_name", "DB name", "identity"),
    Field("role", "Role (Primary/Replica)", "identity"),
    Field("engine", "Engine", "identity"),
    Field("engine_version", "Engine version", "identity"),
    Field(
        "extended_support_enabled", "RDS Extended Support (Enabled/Disabled)", "groups"
    ),
    Field(
        "auto_minor_version_upgrade", "Auto minor version upgrade (Yes/No)", "groups"
    ),
    Field("instance_class", "Instance class", "compute"),
    Field("vcpu", "vCPU", "compute", "double", (RDS, PROVISIONED)),
    Field("ram_gib", "RAM (GiB)", "compute", "double", (RDS, PROVISIONED)),
    Field("min_acu", "Min ACU", "compute", "double", (SERVERLESS,)),
    Field("max_acu", "Max ACU", "compute", "double", (SERVERLESS,)),
    Field("storage_type", "Storage type (gp3/gp2/io1)", "storage", "string", (RDS,)),
    Field(
        "allocated_storage_gib", "Allocated storage (GiB)", "storage", "double", (RDS,)
    ),
    Field("provisioned_iops", "Provisioned IOPS", "storage", "double", (RDS,)),
    Field(
        "storage_throughput_mib",
        "Storage throughput (MiB/s)",
        "storage",
        "double",
        (RDS,),
    ),
    Field(
        "storage_autoscaling",
        "Storage autoscaling (Enabled/Disabled)",
        "storage",
        "string",
        (RDS,),
    ),
    Field(
        "max_storage_threshold_gib",
        "Max storage threshold (GiB)",
        "storage",
        "double",
        (RDS,),
    ),
    Field("db_parameter_group", "DB parameter group", "groups", "string", (RDS,)),
    Field("option_group", "Option group", "groups", "string", (RDS,)),
    Field(
        "db_cluster_parameter_group",
        "DB cluster parameter group",
        "groups",
        "string",
        AURORA,
    ),
    Field(
        "db_instance_parameter_group",
        "DB instance parameter group",
        "groups",
        "string",
        AURORA,
    ),
    Field("master_username", "Master username", "security"),
    Field("publicly_accessible", "Publicly accessible (Yes/No)", "security"),
    Field("deletion_protection", "Deletion protection (Enabled/Disabled)", "security"),
    Field("backup_retention_days", "Backup retention (days)", "security", "int"),
    Field("monitoring_type", "Monitoring type (Database Insights)", "observability"),
    Field(
        "performance_insights_enabled",
        "Performance Insights enabled (Yes/No)",
        "observability",
    ),
    Field(
        "performance_insights_retention_days",
        "Performance Insights retention (days)",
        "observability",
        "int",
    ),
    Field(
        "enhanced_monitoring_enabled",
        "Enhanced Monitoring (Enabled/Disabled)",
        "observability",
    ),
    Field(
        "enhanced_monitoring_interval_sec",
        "Enhanced Monitoring interval (sec)",
        "observability",
        "int",
    ),
    Field(
        "logs_exported_cloudwatch",
        "Logs exported to CloudWatch (slow/audit/error/general)",
        "observability",
    ),
)
LABELS = {field.column: field.label for field in FIELDS}

# The fields that are answered with yes or no, and the Portuguese and English words used for either answer.
YES_NO_LABELS = (
    "RDS Extended Support (Enabled/Disabled)",
    "Auto minor version upgrade (Yes/No)",
    "Secondary AZ",
    "Publicly accessible (Yes/No)",
    "Deletion protection (Enabled/Disabled)",
    "Enhanced Monitoring (Enabled/Disabled)",
    "Monitoring type (Database Insights)",
    "Performance Insights enabled (Yes/No)",
    "Storage autoscaling (Enabled/Disabled)",
)
TRUTHY_VALUES = ("sim", "yes", "y", "true", "1", "enabled", "on", "ativo", "habilitado")
FALSY_VALUES = (
    "nao",
    "não",
    "no",
    "n",
    "false",
    "0",
    "disabled",
    "off",
    "inativo",
    "desabilitado",
)

# All fields of a sheet, known or not.
ATTRIBUTES_TYPE = "array<struct<key: string, value: string>>"
