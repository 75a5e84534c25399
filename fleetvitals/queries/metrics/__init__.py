"""Layer A queries: monitoring exports, the time series built from them, and per-run KPIs and findings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from fleetvitals.catalog import INVENTORY, METRICS, RUN_KEYS
from fleetvitals.functions.numbers import finite_or_null
from fleetvitals.operators import inventory, kpis, rules, series
from fleetvitals.plans import history, ingest
from fleetvitals.queries.inputs import QueryInputs
from fleetvitals.runtime import checkpoint, run_concurrently, work_folder
from fleetvitals.sources import inventory_sheets, metric_exports, wide_sheets
from fleetvitals.sources.landing import get_runs_with_files
from fleetvitals.sources.store import RunStore
from fleetvitals.sources.tables import SCHEMAS


def metric_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each export with its metric, whether that metric is allowed for the run's engine, and its datapoint count."""
    exports = metric_exports.classify_exports(
        QueryInputs(spark, data_dir).files(METRICS)
    )
    return metric_exports.build_export_manifest(
        exports, metric_exports.parse_datapoints(exports)
    ).drop("path", "status")


def metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the resource, label, statistic and period from each export's preamble."""
    labeled_exports = metric_exports.with_labels(
        QueryInputs(spark, data_dir).files(METRICS)
    )
    return labeled_exports.select(
        *RUN_KEYS, col("file_name").alias("source_file"), *metric_exports.LABEL_COLUMNS
    )


def metric_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw exports and return the stored samples in long format."""
    data = QueryInputs(spark, data_dir)
    files = data.files(METRICS)
    ingest.ingest_metrics(data.warehouse.metrics, files, get_runs_with_files(files))
    return data.warehouse.metrics.read("samples")


def metric_wide_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the manually created wide metric sheets and return their rows with a common schema and UTC timestamps."""
    data = QueryInputs(spark, data_dir)
    sheets = data.landing.wide_sheets(data.runs)
    ingest.ingest_wide_sheets(
        data.warehouse.wide_sheets, sheets, get_runs_with_files(sheets)
    )
    return data.warehouse.wide_sheets.read("wide")


def wide_sheet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs from the wide metric sheets, using the capacities in the accompanying inventory sheets."""
    data = QueryInputs(spark, data_dir)
    inventory_rows = inventory_sheets.sheet_rows(
        inventory_sheets.open_sheets(data.files(INVENTORY))
    )
    modes = inventory.resolve_engine_modes(
        data.runs,
        inventory.profiles(inventory.extract_sheet_settings(inventory_rows, data.runs)),
    )
    sheets = checkpoint(
        wide_sheets.parse_wide_sheet_headers(data.landing.wide_sheets(data.runs))
    )
    metric_series = series.MetricSeries.from_sheets(
        wide_sheets.parse_wide_rows(sheets), sheets
    )
    monitored_runs = kpis.build_monitored_runs(metric_series.reported, modes)
    return kpis.build_kpi_table(kpis.vitals(metric_series.readings, monitored_runs))


def collected_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the samples as Parquet and CSV, overwrite the latest week, and summarize each archive by run."""
    samples = QueryInputs(spark, data_dir).table("metric_samples")
    latest_samples = samples.filter(
        col("week") == samples.agg(F.max("week")).first()[0]
    )

    def archive_samples(file_format: str) -> DataFrame:
        store = RunStore(
            spark,
            work_folder(spark, "archive"),
            {"samples": SCHEMAS["metric_samples"]},
            file_format,
        )
        for batch in (samples, latest_samples):
            store.replace("samples", batch)
        return store.read("samples").withColumn("format", lit(file_format))

    archived = DataFrame.union(
        *run_concurrently(
            spark, partial(archive_samples, "parquet"), partial(archive_samples, "csv")
        )
    )
    return archived.groupBy("format", *RUN_KEYS).agg(
        count("*").alias("row_count"),
        count(finite_or_null("value")).alias("valued"),
        count_if(coalesce("resource_id", lit("")) == "").alias("unlabelled"),
        count_distinct("metric").alias("metrics"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(finite_or_null("value")).alias("value_sum"),
    )


def metric_rerun_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed exports into the sample history and summarize the result by run and metric."""
    data = QueryInputs(spark, data_dir)
    sample_history = history.SampleHistory(spark, work_folder(spark, "sample-history"))
    sample_history.merge(data.table("metric_samples"))
    sample_history.merge(
        metric_exports.parse_datapoints(
            metric_exports.classify_exports(data.files(METRICS))
        )
    )
    return sample_history.contents()


def engine_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags that determine which metrics and rules apply to each run."""
    return QueryInputs(spark, data_dir).modes.select(*RUN_KEYS, *inventory.MODE_COLUMNS)


def metric_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the samples to one row per run and timestamp, with one column per metric."""
    return QueryInputs(spark, data_dir).monitoring.wide()


def total_iops_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived total IOPS rows that are appended to the long-format samples."""
    samples = series.with_total_iops(
        QueryInputs(spark, data_dir).table("metric_samples")
    )
    total_iops = samples.filter(col("source_file").isNotNull())
    return total_iops.select(
        *RUN_KEYS, "resource_id", "ts", "metric", "stat", "source_file", "value"
    )


def metric_datapoint_counts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count datapoints per run and allowed metric; with ``strict``, raise an error if a required metric is missing."""
    data = QueryInputs(spark, data_dir)
    ingest.audit_datapoints(
        data.warehouse.metrics, data.table("metric_samples"), data.runs, strict
    )
    return data.warehouse.metrics.read("datapoints")


def memory_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return free memory over time, in GiB and relative to total RAM."""
    data = QueryInputs(spark, data_dir)
    return series.memory_headroom(data.table("metric_samples"), data.modes)


def storage_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return free and used storage over time, in GiB and relative to allocated storage."""
    data = QueryInputs(spark, data_dir)
    return series.compute_storage_headroom(data.table("metric_samples"), data.modes)


def metric_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, mean, exact p95 and maximum of each series that applies to a run."""
    return kpis.build_kpi_table(QueryInputs(spark, data_dir).vitals)


def metric_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU, load, connection, memory, storage, IOPS and latency rules triggered by each run."""
    return rules.metric_findings(QueryInputs(spark, data_dir).vitals).drop("message")


def metric_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest and five lowest datapoints per run and metric."""
    return kpis.find_all_peaks(QueryInputs(spark, data_dir).table("metric_samples"))


def peak_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all health metrics at each run's five highest CPU and load peaks."""
    data = QueryInputs(spark, data_dir)
    return kpis.get_peak_snapshots(data.monitoring.readings, data.monitored)
