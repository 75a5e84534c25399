"""Batch and streaming readers for inputs stored as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fleetvitals.catalog import RUN_SCHEMA, slowlog
from fleetvitals.sources.calendars import RECORD_SCHEMA

_FILE_SCHEMA = "path string, modified_at timestamp, content string"

SCHEMAS = {
    "run_configs": f"config_path string, {RUN_SCHEMA}, engine_hint string, tz_offset_hours int",
    "input_files": _FILE_SCHEMA,
    "extra_files": _FILE_SCHEMA,
    "config_files": _FILE_SCHEMA,
    "support_calendars": RECORD_SCHEMA,
    "inventory_rows": f"{RUN_SCHEMA}, row_no bigint, secao string, campo string, primary_value string",
    "metric_samples": (
        f"{RUN_SCHEMA}, ts timestamp, resource_id string, metric string, stat string, period_sec int, value double, "
        "received_at timestamp"
    ),
    "object_lines": f"{RUN_SCHEMA}, file_name string, line_no bigint, line string",
    "slowlog_summaries": (
        f"{RUN_SCHEMA}, dataset string, source_file string, row_no bigint, "
        + ", ".join(
            f"{column} string"
            for column in (*slowlog.DIMENSION_ALIASES, *slowlog.MEASURE_TYPES)
        )
    ),
    "slow_executions": (
        f"execution_id bigint, {RUN_SCHEMA}, ts timestamp, statement string, db_user string, src_ip string, "
        "query_time_s double, lock_time_s double, rows_sent bigint, rows_examined bigint, received_at timestamp"
    ),
}

# Limit the input bytes per core in each micro-batch, so a backlog is processed in resumable increments.
_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that picks up new files."""
    # The file stream source requires a folder or a glob pattern; this glob also matches a single file.
    return (
        _stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def _stream_reader(spark: SparkSession) -> DataStreamReader:
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # With the default maxFileAge, Spark would skip files copied in with a modification time more than a week old.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
