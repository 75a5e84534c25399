"""Base class for the streaming jobs.

Samples and log entries can arrive days late and must still be counted, which rules out a watermark. Without one,
Spark's state store would have to hold the full history, so unbounded state is kept in date-partitioned tables instead.
Each micro-batch reads only the partitions its rows fall in and writes only the rows it changes. It releases its
intermediate tables on completion, and files replaced by compaction are vacuumed periodically, so disk usage depends
only on data volume.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetvitals.runtime import cached, scratch_space
from fleetvitals.sizing import small_splits
from fleetvitals.sources.store import Load, Store, Table

# Compact a partition once it has been written to this many times.
_LOADS_BEFORE_COMPACTION = 32


class StreamJob(ABC):
    """Applies each micro-batch exactly once to the ``tables`` under ``root``, which also holds the checkpoint."""

    tables: ClassVar[dict[str, Table]]
    output_mode = "append"
    # Retention period for files replaced by compaction, so that in-flight readers can finish.
    reader_grace = timedelta(hours=1)

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, self.tables)

    @abstractmethod
    def prepare(self, *inputs: DataFrame) -> DataFrame:
        """Build the streaming DataFrame to process from the job's input streams and static tables."""

    @abstractmethod
    def apply(self, load: Load, batch: DataFrame) -> None:
        """Write the changes for one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed micro-batch."""

    def start(self, *inputs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'), or else process available data and stop."""
        writer = (
            self.prepare(*inputs)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            writer.option("checkpointLocation", f"{self.store.folder.uri}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *inputs: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last checkpoint and return the `result`."""
        # Set the split size up front: a micro-batch is already split into tasks when it reaches the store.
        with small_splits(self.store.spark):
            self.start(*inputs).awaitTermination()
        return self.result()

    def stored_beside(
        self, name: str, rows: DataFrame, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Read stored rows from the partitions and buckets of ``rows``, optionally only those matching on ``join_keys``.

        Spark broadcasts a small batch for the join, so non-matching stored rows are never shuffled.
        """
        affected = rows.select(
            self.tables[name].partition, self.tables[name].bucket()
        ).distinct()
        partition_buckets = affected.collect() if self.store.partitions(name) else []
        dates, buckets = ({row[index] for row in partition_buckets} for index in (0, 1))
        return self.store.read(
            name, dates, rows.select(*join_keys) if join_keys else None, buckets
        )

    def append(self, load: Load, name: str, rows: DataFrame) -> DataFrame:
        """Rebalance and append ``rows`` to avoid small files. Spark splits any partition too large for one task."""
        table = self.tables[name]
        return load.append(
            name,
            rows.withColumn("bucket", table.bucket()).hint(
                "rebalance", table.partition, "bucket"
            ),
        )

    def unseen(self, name: str, rows: DataFrame, dedup_keys: list[str]) -> DataFrame:
        """Deduplicate ``rows`` on ``dedup_keys`` and drop those already in the table."""
        return rows.dropDuplicates(dedup_keys).join(
            self.stored_beside(name, rows, dedup_keys), dedup_keys, "left_anti"
        )

    def append_unseen(
        self, load: Load, name: str, rows: DataFrame, dedup_keys: list[str]
    ) -> DataFrame:
        """Append and return the deduplicated rows that are not yet in the table (see `unseen`)."""
        return self.append(load, name, self.unseen(name, rows, dedup_keys))

    def accumulate(
        self,
        load: Load,
        name: str,
        updates: DataFrame,
        **aggregations: Callable[[str], Column],
    ) -> None:
        """Upsert ``updates`` (one row per key), merging each non-key column with its stored value via ``aggregations``."""
        table = self.tables[name]
        if not self.store.partitions(name):
            self.append(load, name, updates)
            return
        with cached(updates):
            stored = self.stored_beside(name, updates, table.key)
            grouped = updates.unionByName(stored).groupBy(
                *dict.fromkeys((*table.key, table.partition))
            )
            self.append(
                load,
                name,
                grouped.agg(
                    *(
                        agg_func(column).alias(column)
                        for column, agg_func in aggregations.items()
                    )
                ),
            )

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if self.store.last_commit().label == label:
            # Replayed batch: the job stopped after the store's commit but before Spark's. Stateful operators must
            # still process the rows.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_space(), self.store.load(label) as load:
            self.apply(load, batch)
        self.store.compact(_LOADS_BEFORE_COMPACTION)
        if (batch_id + 1) % _LOADS_BEFORE_COMPACTION == 0:
            self.store.vacuum(self.reader_grace)
