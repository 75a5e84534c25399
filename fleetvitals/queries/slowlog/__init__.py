"""Layer C queries: slow query analysis from exported summaries and individual log entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from fleetvitals.catalog import RUN_KEYS, SLOWLOG
from fleetvitals.operators import executions, slowlog
from fleetvitals.operators.series import MetricSeries
from fleetvitals.plans import ingest
from fleetvitals.queries.inputs import QueryInputs
from fleetvitals.sources import slowlog_exports
from fleetvitals.sources.configs import validate_configs
from fleetvitals.sources.landing import get_runs_with_files


def slowlog_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each readable export to one row per cell, labeled with the column name from the export's header."""
    return slowlog_exports.explode_export_cells(_load_exports(spark, data_dir))


def slowlog_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each export with its status and the dataset inferred from its file name or header."""
    classified_exports = slowlog_exports.recognize(_load_exports(spark, data_dir))
    return classified_exports.select(
        *slowlog_exports.FILE_KEY, "status", "dataset", "matched_by", "row_count"
    )


def slowlog_classify_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the dataset of each non-empty export from its content, ignoring the file name."""
    classified_exports = slowlog_exports.recognize_by_content(
        _load_exports(spark, data_dir).filter("row_count > 0")
    )
    return classified_exports.select(
        *slowlog_exports.FILE_KEY, "dataset", "matched_by", "row_count"
    )


def slowlog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw exports and return the stored summaries."""
    data = QueryInputs(spark, data_dir)
    files = data.files(SLOWLOG)
    ingest.ingest_slowlog(data.warehouse.slowlog, files, get_runs_with_files(files))
    return data.warehouse.slowlog.read("summaries").drop("measure", "further")


def slowlog_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports referenced by the YAML configs and return the stored values of their extra columns."""
    data = QueryInputs(spark, data_dir)
    store = data.warehouse.slowlog
    landing = data.whole_landing
    accepted_runs = ingest.register_runs(
        data.warehouse.configs, validate_configs(data.yaml_configs)
    )
    slowlog_files = landing.locate(accepted_runs).files.filter(col("kind") == SLOWLOG)
    ingest.ingest_slowlog(
        store,
        landing.fetch(slowlog_files).by_kind[SLOWLOG],
        get_runs_with_files(slowlog_files),
    )
    return store.read("summaries").select(
        *slowlog_exports.FILE_KEY, "row_no", "dataset", inline("further")
    )


def top_sql_total_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's statements by total query time."""
    return slowlog.rank_by_measure(
        QueryInputs(spark, data_dir).summaries, "top_sql_total_time"
    )


def top_sql_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's statements by call count."""
    return slowlog.rank_by_measure(
        QueryInputs(spark, data_dir).summaries, "top_sql_calls"
    )


def top_sql_lock_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's statements by total lock time."""
    return slowlog.rank_by_measure(
        QueryInputs(spark, data_dir).summaries, "top_sql_lock_total"
    )


def top_sql_worst_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's statements by their slowest execution."""
    return slowlog.rank_by_measure(
        QueryInputs(spark, data_dir).summaries, "top_sql_worst_single"
    )


def top_sql_rows_examined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's statements by total rows examined."""
    return slowlog.rank_by_measure(
        QueryInputs(spark, data_dir).summaries, "top_sql_rows_examined"
    )


def top_users_total_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top five users by total query time."""
    return slowlog.rank_by_measure(
        QueryInputs(spark, data_dir).summaries, "top_users_total_time"
    )


def top_srcip_total_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top five client addresses by total query time."""
    return slowlog.rank_by_measure(
        QueryInputs(spark, data_dir).summaries, "top_srcip_total_time"
    )


def slowlog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's executions by statement, by user and by client address."""
    return executions.rollup(QueryInputs(spark, data_dir).table("slow_executions"))


def statement_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's executions by statement digest (normalized SQL)."""
    return executions.compute_statement_digests(
        QueryInputs(spark, data_dir).table("slow_executions")
    )


def statement_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the statement digests that took at least twice as long as in the previous week."""
    return executions.find_regressions(statement_digests(spark, data_dir))


def slow_time_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slow query time per run and table, with table size, fragmentation and full scans, to prioritize tuning."""
    data = QueryInputs(spark, data_dir)
    return executions.aggregate_time_by_table(
        data.table("slow_executions"), data.object_records(executions.TABLE_METRICS)
    )


def lock_wait_suspects(
    spark: SparkSession, data_dir: str, min_lock_seconds: float = 1
) -> DataFrame:
    """For each long lock wait, find the slow executions that ran concurrently on the same tables."""
    return executions.find_lock_suspects(
        QueryInputs(spark, data_dir).table("slow_executions"), min_lock_seconds
    )


def nearest_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each execution to its run's nearest metric sample in time, within a five-minute tolerance."""
    data = QueryInputs(spark, data_dir)
    metric_series = MetricSeries(data.monitoring.readings, data.reported)
    return executions.with_nearest_sample(data.table("slow_executions"), metric_series)


def statements_at_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most expensive statements around each of a run's five highest CPU peaks."""
    data = QueryInputs(spark, data_dir)
    return executions.statements_at_peaks(
        data.table("slow_executions"), data.table("metric_samples")
    )


def _load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return slowlog_exports.parse_export_headers(
        QueryInputs(spark, data_dir).files(SLOWLOG)
    )
