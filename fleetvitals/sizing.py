"""Task sizing for data that is far larger in memory than on disk.

Spark sizes tasks by stored bytes. A sample takes two or three bytes in Parquet and about two hundred in a sort, so a
default-sized task would hold gigabytes. Spark exposes these settings per session only, not per read or write. None of
them affects results, and a session that is already configured for smaller tasks keeps its values.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.session import DEFAULT_SPARK_CONF

_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_SPLIT_BYTES = 8 * 2**20
# Number of small files that can still be packed into one task.
_FILES_PER_SPLIT = 16
_SHUFFLE_PARTITION_BYTES = 16 * 2**20
_ROWS_PER_TASK = 1_000_000

_lock = threading.Lock()
# Maps (session, setting) to (original value, number of active overrides).
_held: dict[tuple, tuple[str | None, int]] = {}


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task keep one file open per partition instead of sorting its rows by partition before writing.

    The setting is never restored: disabling it would fail a write in another thread that was planned without the sort.
    """
    if not int(spark.conf.get(_MAX_FILE_WRITERS_SETTING)):
        spark.conf.set(
            _MAX_FILE_WRITERS_SETTING, DEFAULT_SPARK_CONF[_MAX_FILE_WRITERS_SETTING]
        )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap input splits at a few megabytes, so that more input yields more tasks rather than larger ones."""
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), _SPLIT_BYTES)
    open_cost_bytes = min(
        spark._jconf.filesOpenCostInBytes(), _SPLIT_BYTES // _FILES_PER_SPLIT
    )
    with (
        _override_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes),
        _override_setting(spark, "spark.sql.files.openCostInBytes", open_cost_bytes),
    ):
        yield


@contextmanager
def small_tasks(scan: DataFrame, values_per_row: int = 1) -> Iterator[None]:
    """Apply `small_splits` and scale shuffle partitions to the row count of ``scan``. Triggers a count job."""
    spark = scan.sparkSession
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(advisory_size_key)
        )
    )
    num_partitions = max(
        spark._jconf.numShufflePartitions(), estimate_task_count(scan, values_per_row)
    )
    with (
        small_splits(spark),
        _override_setting(
            spark, advisory_size_key, min(advisory_bytes, _SHUFFLE_PARTITION_BYTES)
        ),
        _override_setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            num_partitions,
        ),
    ):
        yield


def estimate_task_count(rows: DataFrame, values_per_row: int = 1) -> int:
    """Return a task count that uses all cores and limits the rows per task. Triggers a count job.

    Each wide row is weighted as ``values_per_row`` samples.
    """
    return (
        rows.sparkSession.sparkContext.defaultParallelism
        + rows.count() * values_per_row // _ROWS_PER_TASK
    )


@contextmanager
def _override_setting(
    spark: SparkSession, name: str, value: int | str
) -> Iterator[None]:
    """Temporarily override a setting. Overrides may overlap across threads; the last to exit restores the original."""
    key = (spark._jsparkSession, name)
    with _lock:
        original_value, ref_count = _held.get(key) or (spark.conf.get(name, None), 0)
        spark.conf.set(name, str(value))
        _held[key] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _lock:
            original_value, ref_count = _held.pop(key)
            if ref_count > 1:
                _held[key] = original_value, ref_count - 1
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)
