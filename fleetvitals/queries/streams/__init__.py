"""Streaming jobs, each run over all available data in a data directory. Results match the equivalent batch query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.queries.inputs import QueryInputs
from fleetvitals.runtime import materialize, work_folder
from fleetvitals.sources.tables import stream_table
from fleetvitals.streaming.metrics import (
    ExportIngest,
    HeadroomAlerts,
    LatestSamples,
    MetricWindows,
)
from fleetvitals.streaming.slowlog import SlowBursts, SpikeExecutions, StatementRollup


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally updated audit of the landed metric exports."""
    data = QueryInputs(spark, data_dir)
    job = ExportIngest(spark, work_folder(spark, "export-ingest"))
    return job.catch_up(data.stream("input_files"), materialize(data.runs))


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each instance's metrics over six-hour windows."""
    job = MetricWindows(spark, work_folder(spark, "metric-windows"))
    return job.catch_up(stream_table(spark, data_dir, "metric_samples"))


def stream_latest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each resource and metric."""
    job = LatestSamples(spark, work_folder(spark, "latest-samples"))
    return job.catch_up(stream_table(spark, data_dir, "metric_samples"))


def stream_headroom_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alerts on CPU, connections, memory and storage."""
    data = QueryInputs(spark, data_dir)
    job = HeadroomAlerts(spark, work_folder(spark, "headroom-alerts"))
    return job.catch_up(data.stream("metric_samples"), materialize(data.modes))


def stream_slowlog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's slow executions by statement."""
    job = StatementRollup(spark, work_folder(spark, "statement-rollup"))
    return job.catch_up(stream_table(spark, data_dir, "slow_executions"))


def stream_slow_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of slow queries on each instance."""
    job = SlowBursts(spark, work_folder(spark, "slow-bursts"))
    return job.catch_up(stream_table(spark, data_dir, "slow_executions"))


def stream_spike_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slow queries logged around the time of a CPU spike."""
    data = QueryInputs(spark, data_dir)
    job = SpikeExecutions(spark, work_folder(spark, "spike-executions"))
    return job.catch_up(data.stream("slow_executions"), data.stream("metric_samples"))
