"""Run-level queries: config validation, input file discovery and assessments across all layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from fleetvitals.catalog import INVENTORY, METRICS, OBJECTS, RUN_KEYS, SLOWLOG
from fleetvitals.operators import lifecycle, objects, rules
from fleetvitals.plans import assessment, collection, ingest
from fleetvitals.plans.options import Options
from fleetvitals.queries.inputs import QueryInputs
from fleetvitals.runtime import run_concurrently, join_lookup, materialize
from fleetvitals.sources.configs import (
    ACCEPTED,
    DUPLICATE,
    LOCATION_COLUMNS,
    SETTING_COLUMNS,
    validate_configs,
)
from fleetvitals.sources.landing import LandingTable


def weekly_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all four layers for each accepted run that has raw files, and return one row per run."""
    data = QueryInputs(spark, data_dir)
    return assessment.assess(
        data.warehouse,
        data.table("run_configs"),
        data.landing,
        data.table("support_calendars"),
    )


def configured_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each run in the YAML configs from its configured locations, evaluating wide metric sheets like exports.

    Export timestamps are assumed to be in UTC unless the config specifies otherwise.
    """
    data = QueryInputs(spark, data_dir)
    warehouse = data.warehouse
    options = Options(runs_without_files=True, tz_offset_hours=0, wide_sheets=True)
    calendars = data.table("support_calendars")
    results = assessment.assess(
        warehouse, data.yaml_configs, data.whole_landing, calendars, options=options
    )
    metric_sources = (
        warehouse.metrics.read("samples"),
        warehouse.wide_sheets.read("wide"),
    )
    timestamps = DataFrame.union(*(df.select(*RUN_KEYS, "ts") for df in metric_sources))
    first_timestamps = timestamps.groupBy(*RUN_KEYS).agg(F.min("ts").alias("first_ts"))
    enriched_results = results.join(warehouse.collected.read("runs"), RUN_KEYS).join(
        first_timestamps, RUN_KEYS, "left"
    )
    leading_columns = [
        *RUN_KEYS,
        "has_inventory",
        "metric_source",
        "datapoints",
        "first_ts",
    ]
    return enriched_results.select(
        *leading_columns, *results.drop(*leading_columns).columns
    )


def instance_reassessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the input tables, reassess instances with new files for a backfilled week, and return all runs.

    ``delivered_layers`` lists the layers overwritten by the new files; all other layers and instances are unchanged.
    """
    data = QueryInputs(spark, data_dir)
    warehouse = data.warehouse
    runs = materialize(data.runs)
    collection.backfill_tables(
        warehouse,
        runs,
        data.calendar,
        _get_layer_tables(data, data.table("metric_samples")),
    )
    assessment.rebuild_reports(warehouse)
    updated_instances = materialize(
        data.landing.inputs(warehouse.collected.read("runs"))
        .select("instance")
        .distinct()
    )
    calendars = data.table("support_calendars")
    assessment.assess(
        warehouse,
        data.table("run_configs"),
        data.landing,
        calendars,
        instances=updated_instances,
    )
    delivered_layers = warehouse.collected.read_last_load("runs").select(
        *RUN_KEYS, "delivered_layers"
    )
    return delivered_layers.join(
        warehouse.assessments.read("results"), RUN_KEYS, "right"
    ).fillna("", "delivered_layers")


def report_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest week and then the earlier weeks, rebuild reports from the store only, and count each report's rows.

    The stored time series are bucketed by run to optimize for repeated reporting.
    """
    data = QueryInputs(
        spark, data_dir, run_buckets=spark.sparkContext.defaultParallelism
    )
    warehouse = data.warehouse
    run_configs = data.table("run_configs")
    latest_week = lit(data.landing.inputs(data.runs).agg(F.max("week")).first()[0])
    for week_filter in (col("week") == latest_week, col("week") < latest_week):
        collection.CollectionJob(
            warehouse,
            run_configs.filter(week_filter),
            data.landing,
            data.table("support_calendars"),
        ).run()
    runs = assessment.rebuild_reports(warehouse)
    reports = {
        "inventory_report": warehouse.inventory_report.read("items"),
        "metric_kpis": warehouse.metric_report.read("kpis"),
        "metric_findings": warehouse.metric_report.read("findings"),
        "metric_coverage_gaps": warehouse.metric_report.read("gaps"),
        "peak_snapshots": warehouse.metric_report.read("peaks"),
        "object_report": warehouse.object_report.read("overview"),
        "instance_facts_unpivot": warehouse.object_report.read("facts"),
        "object_findings": warehouse.object_report.read("findings"),
        "slowlog_report": warehouse.slowlog_report.read("listings"),
        "slowlog_coverage_gaps": warehouse.slowlog_report.read("gaps"),
    }
    report_rows = reduce(
        DataFrame.union,
        (
            df.select(*RUN_KEYS, lit(name).alias("report"))
            for name, df in reports.items()
        ),
    )
    row_counts = report_rows.groupBy(*RUN_KEYS, "report").agg(
        count("*").alias("row_count")
    )
    expected_reports = runs.select(
        *RUN_KEYS, explode(lit(list(reports))).alias("report")
    )
    return expected_reports.join(row_counts, [*RUN_KEYS, "report"], "left").fillna(
        0, "row_count"
    )


def config_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each YAML config's status and, for accepted or duplicate configs, the declared run, settings and locations."""
    data = QueryInputs(spark, data_dir)
    store = data.warehouse.configs
    ingest.register_runs(
        store, validate_configs(data.yaml_configs, default_offset_hours=None)
    )
    is_valid = col("status").isin(ACCEPTED, DUPLICATE)
    config_columns = (
        when(is_valid, col(column)).alias(column)
        for column in (*RUN_KEYS, *SETTING_COLUMNS, *LOCATION_COLUMNS)
    )
    return (
        store.read("accepted")
        .union(store.read("rejected"))
        .select("config_path", "status", *config_columns)
    )


def run_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each config with defaults applied and its status: accepted, or rejected for a missing week or duplicate run."""
    data = QueryInputs(spark, data_dir)
    store = data.warehouse.configs
    ingest.register_runs(store, validate_configs(data.table("run_configs")))
    stored_configs = store.read("accepted").union(store.read("rejected"))
    return stored_configs.select(
        "config_path", *RUN_KEYS, "engine_hint", "tz_offset_hours", "status"
    )


def input_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that an assessment would read, by run and layer."""
    data = QueryInputs(spark, data_dir)
    input_files = LandingTable(data.table("input_files")).inputs(data.runs)
    return input_files.select(
        "path", *RUN_KEYS, "layer", "file_name", "size_bytes", "modified_at"
    )


def ignored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that are ignored, with the reason for each."""
    data = QueryInputs(spark, data_dir)
    return LandingTable(data.table("input_files")).ignored(
        validate_configs(data.table("run_configs"))
    )


def _get_layer_tables(
    data: QueryInputs, metric_samples: DataFrame
) -> dict[str, DataFrame]:
    return {
        INVENTORY: data.table("inventory_rows"),
        METRICS: metric_samples,
        OBJECTS: data.table("object_lines"),
        SLOWLOG: data.table("slowlog_summaries"),
    }
