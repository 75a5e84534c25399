"""Helpers for tuning query execution and persisting intermediate results that survive executor loss."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, inline, struct, xxhash64

from fleetvitals.sources.folders import Folder

T = TypeVar("T")

_EVENT_WAIT_SECONDS = 10

_scratch_stack: ContextVar[ExitStack | None] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all cluster nodes, as configured by ``spark.checkpoint.dir``.

    A local session runs on a single node, so if no folder is configured it falls back to its own folder under
    ``spark.local.dir``, which Spark cleans up when the session ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = f"file:{SparkFiles.getRootDirectory()}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/fleetvitals/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space() -> Iterator[None]:
    """Clean up the intermediate results created in the block on exit, even if an exception is raised.

    Data that must outlive the block has to be written to its own location before the block exits. Intermediate results
    created outside any such block are retained, since a DataFrame returned to the caller may still read them.
    """
    with ExitStack() as cleanup_stack:
        token = _scratch_stack.set(cleanup_stack)
        try:
            yield
        finally:
            _scratch_stack.reset(token)


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a `work_folder` that is cleaned up when the enclosing `scratch_space`, if any, exits."""
    folder = work_folder(spark, "table")
    if _scratch_stack.get():
        _defer_cleanup(Folder(spark, folder))
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that multiple consumers can reuse them without recomputation."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if _scratch_stack.get():
        _defer_cleanup(
            Folder(
                rows.sparkSession,
                checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get(),
            )
        )
    return checkpointed


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Unlike `checkpoint`, this gives Spark accurate size statistics.

    Use it for the lookup side of a join: Spark broadcasts it if it is below the broadcast threshold, before the
    other side has been shuffled, and falls back to a shuffle join if it is not.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


class WriteMetrics:
    """Observes aggregate metrics while ``rows`` are written, and blocks on them only when they are requested.

    Retried tasks are not double-counted as long as there is no shuffle between the observation and the write.
    """

    def __init__(self, rows: DataFrame, /, **figures: Column):
        self._observation = Observation()
        self._named = [agg_expr.alias(name) for name, agg_expr in figures.items()]
        self.rows = rows.observe(self._observation, *self._named)

    def figures(self, stored: DataFrame) -> dict[str, Any]:
        """Return the observed metrics, or recompute them from ``stored`` if an overloaded driver dropped the listener event."""
        future = self._observation._jo.future()
        deadline = time.monotonic() + _EVENT_WAIT_SECONDS
        while not future.isCompleted() and time.monotonic() < deadline:
            time.sleep(0.005)
        # The metrics row is empty if the optimizer pruned the observed rows from the plan.
        if time.monotonic() < deadline and self._observation._jo.getRow().size():
            return self._observation.get
        return stored.agg(*self._named).first().asDict()


def measured(
    rows: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **figures: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Persist ``rows`` using ``keep`` and collect aggregate metrics during the write, avoiding an extra Spark job."""
    write_metrics = WriteMetrics(rows, **figures)
    stored = keep(write_metrics.rows)
    return stored, write_metrics.figures(stored)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the size of ``rows``, estimated from the underlying files, is within the broadcast threshold."""
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors within the block. No files are left behind, and lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so the optimizer cannot inline them into downstream filters or lambdas."""
    return rows.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with a few rows per key.

    Spark broadcasts the lookup if it is small. Otherwise adaptive query execution splits the skewed partition, but only
    if both sides come directly from a shuffle and nothing downstream relies on the join's partitioning. Adding a hash to
    the join keys ensures both, even if the lookup was just aggregated by those keys or the result is about to be.
    """
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("key_hash", key_hash).join(
        lookup.withColumn("key_hash", key_hash), ["key_hash", *keys], how
    )
    return joined.drop("key_hash")


def repartition_small_scan(scan: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, to parallelize work that is expensive for its input size."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores, *keys)
        if scan.rdd.getNumPartitions() < num_cores
        else scan
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently; wait for all of them, then raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _defer_cleanup(folder: Folder) -> None:
    folder.claim()
    _scratch_stack.get().callback(folder.release)
