"""Schemas of the assessment tables and their locations under the output root.

Every table starts with ``instance`` and ``week``. The tables of one step share a store, so they are committed together.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.catalog import (
    RUN_KEYS,
    RUN_SCHEMA,
    inventory,
    metrics,
    objects,
    slowlog,
)
from fleetvitals.sources.configs import LOCATION_COLUMNS
from fleetvitals.sources.store import RunStore


def _columns_ddl(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_SETTINGS_SCHEMA = "engine_hint string, tz_offset_hours int"
_CONFIG_SCHEMA = (
    f"config_path string, {_SETTINGS_SCHEMA}, status string, {_columns_ddl(LOCATION_COLUMNS, 'string')}, ignored_keys array<string>, "
    "support_dir string"
)
_REJECTED_SCHEMA = "path string, reason string"
_FINDING_SCHEMA = (
    "rule_id string, rule_order int, severity string, observed double, message string"
)
_WIDE_SCHEMA = f"ts timestamp, {_columns_ddl(metrics.WIDE_COLUMNS.values(), 'double')}"
_SUMMARY_SCHEMA = (
    f"source_file string, row_no bigint, dataset string, {_columns_ddl(slowlog.DIMENSION_ALIASES, 'string')}, "
    + ", ".join(
        f"{measure} {data_type}" for measure, data_type in slowlog.MEASURE_TYPES.items()
    )
    + ", measure double"
)

CONFIG_SCHEMAS = {"accepted": _CONFIG_SCHEMA, "rejected": _CONFIG_SCHEMA}

COLLECTED_SCHEMAS = {
    "runs": f"{_SETTINGS_SCHEMA}, layers array<string>, delivered_layers string, metric_source string",
    "files": "layer string, path string, size_bytes bigint",
    "dead_ends": "setting string, location string",
}

INVENTORY_SCHEMAS = {
    "manifest": "path string, status string",
    "rejected": _REJECTED_SCHEMA,
    "sheet_rows": "row_no bigint, secao string, campo string, primary_value string",
    "normalized_sheets": "list_no int, section string, field string, value string, appended boolean",
    "profiles": (
        "deployment_type string, "
        + ", ".join(f"{field.column} {field.type}" for field in inventory.FIELDS)
        + ", engine_family string, minor_key string, major_key string, compatible_mysql string, "
        "minor_end date, minor_days int, major_end date, major_days int, year1_start date, year1_days int, "
        "year3_start date, year3_days int, extended_end date, extended_days int, "
        f"warning_level string, warning_reasons string, attributes_json string, attributes {inventory.ATTRIBUTES_TYPE}"
    ),
}

METRIC_SCHEMAS = {
    "manifest": (
        "source_file string, metric_id string, metric string, included boolean, datapoints bigint, valued bigint"
    ),
    "rejected": _REJECTED_SCHEMA,
    "samples": (
        "source_file string, line_no bigint, ts timestamp, resource_id string, metric string, metric_label string, "
        "stat string, period_sec int, value double"
    ),
    "wide": _WIDE_SCHEMA,
    "datapoints": "metric string, datapoints bigint, required boolean, missing_required boolean",
    "deliveries": "files bigint, included_files bigint, datapoints bigint, no_datapoints boolean",
}

WIDE_SHEET_SCHEMAS = {
    "manifest": "status string, metrics array<string>, datapoints bigint",
    "rejected": _REJECTED_SCHEMA,
    "wide": f"row_no bigint, {_WIDE_SCHEMA}",
}

OBJECT_SCHEMAS = {
    "manifest": (
        "dataset string, source_file string, status string, row_count bigint, column_count int, source_bytes bigint"
    ),
    "rejected": _REJECTED_SCHEMA,
    "extra_tables": "dataset string, line_no bigint, column_name string, value string",
    **{
        dataset: f"line_no bigint, {_columns_ddl(columns, 'string')}, surplus array<string>"
        for dataset, columns in objects.COLUMNS.items()
    },
}

SLOWLOG_SCHEMAS = {
    "manifest": "source_file string, status string, dataset string, matched_by string, row_count bigint",
    "rejected": _REJECTED_SCHEMA,
    "summaries": f"{_SUMMARY_SCHEMA}, further array<struct<column_name: string, value: string, numeric_value: double>>",
}

EXECUTION_SCHEMAS = {
    "manifest": "path string, status string, entries bigint, quarantined bigint",
    "rejected": _REJECTED_SCHEMA,
    "quarantine": "path string, entry_no bigint, reason string, text string",
    "executions": (
        "execution_id bigint, path string, entry_no bigint, ts timestamp, statement string, db_user string, "
        "src_ip string, query_time_s double, lock_time_s double, rows_sent bigint, rows_examined bigint, "
        "received_at timestamp"
    ),
}

INVENTORY_REPORT_SCHEMAS = {
    "items": "section string, item string, value string",
    "advice": (
        "minor_days int, level string, expired boolean, advise_upgrade boolean, advise_manual_patching boolean, "
        "message string"
    ),
    "attributes": "field string, list_no int, value string",
}

METRIC_REPORT_SCHEMAS = {
    "series": (
        f"{_WIDE_SCHEMA}, mem_free_gib double, mem_free_pct double, storage_free_gib double, storage_used_gib double, "
        "storage_free_pct double, storage_used_pct double"
    ),
    "kpis": (
        "metric string, unit string, points bigint, min_value double, avg_value double, p95_value double, "
        "max_value double"
    ),
    "findings": _FINDING_SCHEMA,
    "gaps": "metric string",
    "peaks": (
        "event string, rank int, ts timestamp, cpu_pct double, db_load double, connections double, total_iops double, "
        "read_latency_ms double, write_latency_ms double, mem_free_pct double, storage_free_pct double"
    ),
    "headlines": (
        "engine string, sample_times bigint, first_ts timestamp, last_ts timestamp, cpu_p95 double, cpu_max double, "
        "load_p95 double, mem_free_pct_min double, storage_free_pct_min double, total_iops_p95 double, "
        "cpu_peak_ts timestamp, findings string, missing_metrics string"
    ),
}

OBJECT_REPORT_SCHEMAS = {
    "overview": (
        "dataset string, list_no int, db string, table_name string, index_name string, measure double, "
        "index_preview string"
    ),
    "facts": "fact string, list_no int, value string",
    "findings": f"{_FINDING_SCHEMA}, values_seen bigint",
    **{
        dataset: "list_no int, "
        + ", ".join(
            f"{name} {objects.get_column_type(name)}"
            for name in objects.COLUMNS[dataset]
        )
        for dataset in objects.LISTINGS
    },
}

SLOWLOG_REPORT_SCHEMAS = {
    "listings": f"list_no int, full_text string, preview string, {_SUMMARY_SCHEMA}",
    "gaps": "dataset string, layer_missing boolean",
    "files": "source_file string, dataset string, row_count bigint",
}

COMBINED_REPORT_SCHEMAS = {
    "findings": f"layer string, {_FINDING_SCHEMA}",
    "summary": (
        "has_inventory boolean, has_metrics boolean, has_objects boolean, has_slowlog boolean, missing_layers string, "
        "lifecycle_level string, warning_count bigint, info_count bigint, worst_severity string"
    ),
}

PAGE_SCHEMAS = {"files": "page string, part int, path string, size_bytes bigint"}

ASSESSMENT_SCHEMAS = {
    "results": (
        "has_inventory boolean, datapoints bigint, object_rows bigint, slowlog_rows bigint, deployment_type string, "
        "lifecycle_level string, findings string"
    ),
    "steps": "step string, outcome string",
}


def _store_property(
    subdir: str,
    table_schemas: dict[str, str],
    *clustered_tables: str,
    by_run: Iterable[str] = (),
) -> cached_property:
    """Define a cached store. ``clustered_tables`` are the large report inputs; tables in ``by_run`` may be bucketed."""
    schemas = {
        name: f"{RUN_SCHEMA}, {columns}" for name, columns in table_schemas.items()
    }

    def open_store(self: Warehouse) -> RunStore:
        bucket_counts = dict.fromkeys(by_run, self.run_buckets)
        return RunStore(
            self.spark,
            f"{self.root}/{subdir}",
            schemas,
            self.file_format,
            clustered_tables,
            bucket_counts,
        )

    return cached_property(open_store)


class Warehouse:
    """All stores under one output root, for example ``Warehouse(spark, root).metric_report.read("kpis")``.

    ``run_buckets`` sets the number of buckets for the wide series, which lets reports avoid shuffling the readings.
    Later loads keep that layout until a different number is given; 0 disables bucketing.
    """

    configs = _store_property("configs", CONFIG_SCHEMAS)
    collected = _store_property("collected/runs", COLLECTED_SCHEMAS)
    inventory = _store_property("collected/inventory", INVENTORY_SCHEMAS)
    metrics = _store_property(
        "collected/metrics", METRIC_SCHEMAS, "wide", by_run=["wide"]
    )
    wide_sheets = _store_property("collected/wide_sheets", WIDE_SHEET_SCHEMAS, "wide")
    objects = _store_property("collected/objects", OBJECT_SCHEMAS, *objects.COLUMNS)
    slowlog = _store_property("collected/slowlog", SLOWLOG_SCHEMAS, "summaries")
    executions = _store_property("collected/executions", EXECUTION_SCHEMAS)
    inventory_report = _store_property("reports/inventory", INVENTORY_REPORT_SCHEMAS)
    metric_report = _store_property("reports/metrics", METRIC_REPORT_SCHEMAS)
    object_report = _store_property("reports/objects", OBJECT_REPORT_SCHEMAS)
    slowlog_report = _store_property("reports/slowlog", SLOWLOG_REPORT_SCHEMAS)
    combined_report = _store_property("reports/combined", COMBINED_REPORT_SCHEMAS)
    pages = _store_property("reports/pages", PAGE_SCHEMAS)
    assessments = _store_property("assessments", ASSESSMENT_SCHEMAS)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        run_buckets: int | None = None,
    ):
        self.spark = spark
        self.root = str(root)
        self.file_format = file_format
        self.run_buckets = run_buckets

    def stores(self) -> dict[str, RunStore]:
        names = (
            name
            for name, member in vars(Warehouse).items()
            if isinstance(member, cached_property)
        )
        return {name: getattr(self, name) for name in names}

    def runs_with_rows(self) -> DataFrame:
        """Return the runs that have at least one row in any layer, according to the manifests."""
        manifest_filters = (
            (self.inventory, "status = 'ok'"),
            (self.metrics, "datapoints > 0"),
            (self.wide_sheets, "status = 'ok' AND datapoints > 0"),
            (self.objects, "row_count > 0"),
            (self.slowlog, "status = 'ok'"),
            (self.executions, "entries > quarantined"),
        )
        non_empty_runs = (
            store.read("manifest").filter(has_rows).select(*RUN_KEYS)
            for store, has_rows in manifest_filters
        )
        return reduce(DataFrame.union, non_empty_runs).distinct()

    def rejected_files(self) -> DataFrame:
        """Return the rejected files of all layers, with the rejection reason."""
        stores = (
            self.inventory,
            self.metrics,
            self.wide_sheets,
            self.objects,
            self.slowlog,
            self.executions,
        )
        return reduce(DataFrame.union, (store.read("rejected") for store in stores))
