"""Fleet-level queries that go beyond a single run's report by spanning layers, weeks and instances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.catalog.objects import FACTS_DATASET
from fleetvitals.operators import (
    executions,
    forecasts,
    kpis,
    objects,
    saturation,
    sketches,
    trends,
    workloads,
)
from fleetvitals.queries.inputs import QueryInputs
from fleetvitals.sources.tables import read_table


def saturation_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's overloaded runs, worst first, with the statements, user and table to investigate."""
    inputs = QueryInputs(spark, data_dir)
    return saturation.build_triage_list(
        inputs.vitals,
        inputs.summaries,
        inputs.object_records(["table_scans", "table_fragmentation"]),
    )


def saturation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when, and for how long, each instance had at least as many active sessions as vCPUs."""
    return saturation.find_saturation_episodes(
        read_table(spark, data_dir, "metric_samples")
    )


def connection_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how close each run came to its server's connection limit."""
    inputs = QueryInputs(spark, data_dir)
    server_facts = objects.extract_server_facts(inputs.object_records([FACTS_DATASET]))
    return saturation.connection_headroom(inputs.table("metric_samples"), server_facts)


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each run's load with CPU, connections, latency and IOPS."""
    return saturation.compute_load_correlations(
        read_table(spark, data_dir, "metric_samples")
    )


def kpi_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each KPI with its value in the previous week."""
    return trends.compute_kpi_changes(
        kpis.build_kpi_table(QueryInputs(spark, data_dir).vitals)
    )


def finding_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive weeks in which each warning fired, and report whether it was resolved."""
    return trends.finding_streaks(QueryInputs(spark, data_dir).vitals)


def fleet_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each metric across the fleet."""
    return sketches.estimate_metric_percentiles(
        read_table(spark, data_dir, "metric_samples")
    )


def statement_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and p95 execution time of each statement across the fleet."""
    return sketches.estimate_statement_percentiles(
        read_table(spark, data_dir, "slow_executions")
    )


def distinct_workload_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct statements and clients per instance."""
    return sketches.estimate_distinct_workload(
        read_table(spark, data_dir, "slow_executions")
    )


def frequent_statements_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the statements that account for at least 1% of a week's slow log."""
    return sketches.find_frequent_statements(
        read_table(spark, data_dir, "slow_executions")
    )


def shared_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the instances that share clients and should therefore share a maintenance window."""
    return executions.group_instances_by_shared_clients(
        read_table(spark, data_dir, "slow_executions")
    )


def workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the runs into four workload types."""
    return workloads.cluster_workloads(read_table(spark, data_dir, "metric_samples"))


def storage_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the days until each run's storage is full by extrapolating the week's trend."""
    return forecasts.forecast_storage_exhaustion(
        read_table(spark, data_dir, "metric_samples")
    )


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect datapoints in each instance's latest week that are anomalous for their hour."""
    return forecasts.detect_anomalies(read_table(spark, data_dir, "metric_samples"))


def cpu_pressure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of high CPU in the latest week from the preceding weeks."""
    return forecasts.predict_cpu_pressure(read_table(spark, data_dir, "metric_samples"))
