"""Parquet or CSV tables updated together in atomic loads.

Overwriting partitions in place is not sufficient: it leaves a run partially replaced if the job fails, keeps stale rows
when a run's new result is empty, and needs a folder per run and table. Instead, each load writes new folders with the
standard Spark writer, followed by a small commit file that lists the active folders::

    <root>/<table>/load=<id>/week=<date>/part-*
    <root>/_commits/<number>.json

Nothing is overwritten, so concurrent readers are unaffected and uncommitted output from a failed job is never read.
Obsolete folders remain until `Store.vacuum` runs after a grace period that lets their readers finish. A store supports
one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, pmod, row_number, struct
from pyspark.sql.types import StructType

from fleetvitals.catalog import RUN_KEYS, RUN_SCHEMA
from fleetvitals.operators.placement import RUN_KEY, SETTLED, is_colocated, run_key
from fleetvitals.runtime import WriteMetrics, run_concurrently, join_lookup
from fleetvitals.sizing import small_splits, enable_concurrent_writers
from fleetvitals.sources.buckets import open_settled, write_bucketed
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.formats import FORMATS

Partitions = Collection[date | None]

FREED = "freed"
IN_GRACE = "in_grace"
RELEASABLE = "releasable"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LOAD_FOLDER = re.compile(r"load=((\d{9})-[0-9a-f]{8})")
_COMMIT_NAME = re.compile(r"\d{9}\.json")


@dataclass(frozen=True)
class Table:
    """A table's schema, date partition column and optional upsert key.

    With ``buckets``, each partition is hash-bucketed by key, so key lookups scan only a small part of it.
    Each file is sorted by ``clustered_by``, so filters on that column can skip most Parquet pages.
    """

    schema: str
    partition: str | None = "week"
    key: tuple[str, ...] = ()
    buckets: int = 0
    clustered_by: str | None = None

    def bucket(self) -> Column:
        return pmod(F.hash(*self.key), lit(self.buckets)) if self.buckets else lit(0)


class PartitionWrite(NamedTuple):
    """One load's output for one partition. ``subfolder`` is e.g. 'week=2025-09-01', or empty if unpartitioned."""

    table: str
    load: str
    subfolder: str

    @property
    def path(self) -> str:
        return f"{self.table}/load={self.load}/{self.subfolder}"

    @property
    def partition(self) -> date | None:
        value = self.subfolder.partition("=")[2]
        return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)

    def is_in(self, table: str, partitions: Partitions | None = None) -> bool:
        return self.table == table and (
            partitions is None or self.partition in partitions
        )


@dataclass(frozen=True)
class Commit:
    """A snapshot of the store.

    ``pieces`` lists the active partition writes. ``label``, ``written`` and the per-table ``row_counts`` describe the
    latest load.
    """

    number: int = 0
    label: str | None = None
    pieces: Sequence[PartitionWrite] = ()
    written: Sequence[PartitionWrite] = ()
    row_counts: Mapping[str, int] = field(default_factory=dict)


class StaleEntry(NamedTuple):
    """An obsolete folder or commit file and its state after `Store.vacuum`."""

    path: str
    size_bytes: int
    state: str


class RetentionCutoffs(NamedTuple):
    """``horizons`` holds the oldest retained week (``horizon``) per ``instance``; ``latest`` is their upper bound."""

    horizons: DataFrame
    latest: date

    def may_reach(self, write: PartitionWrite) -> bool:
        return write.partition is not None and write.partition < self.latest

    def survivors(self, rows: DataFrame) -> DataFrame:
        is_expired = col("week") < col("horizon")
        return (
            join_lookup(rows, self.horizons, ["instance"], "left")
            .filter(~is_expired.eqNullSafe(True))
            .drop("horizon")
        )


class Store:
    """A set of tables under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, Table],
        file_format: str = "parquet",
    ):
        if file_format not in FORMATS:
            raise ValueError(
                f"Unknown format {file_format!r}; use one of {sorted(FORMATS)}."
            )
        self.spark = spark
        self.folder = Folder(spark, root)
        self.tables = dict(tables)
        self.format = FORMATS[file_format]
        self._known = Commit()

    def last_commit(self) -> Commit:
        number = max(self._commit_numbers(), default=0)
        if number > self._known.number:
            self._known = self._read_commit(number)
        return self._known

    def partitions(self, name: str) -> set[date | None]:
        """Return a table's committed partitions; None represents a null date or an unpartitioned table."""
        return {
            write.partition
            for write in self.last_commit().pieces
            if write.table == name
        }

    def read(
        self,
        name: str,
        partitions: Partitions | None = None,
        keys: DataFrame | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table's current rows, optionally filtered by partition, bucket or key values.

        Returns an empty DataFrame if the table has never been written.
        """
        commit = self.last_commit()
        writes = [write for write in commit.pieces if write.is_in(name, partitions)]
        rows = self.scan(name, writes, buckets)
        if keys is not None:
            rows = rows.join(keys, keys.columns, "left_semi").select(rows.columns)
        return self._current(name, writes, rows, commit).drop("load")

    def read_last_load(self, name: str) -> DataFrame:
        """Read only the rows that the latest load wrote to a table."""
        return self.scan(
            name, [write for write in self.last_commit().written if write.table == name]
        ).drop("load")

    def on_disk(self, name: str) -> DataFrame:
        """Read all data files of a table, including those not referenced by any commit."""
        load_ids = [
            match[1]
            for match in map(_LOAD_FOLDER.fullmatch, self.folder.children(name))
            if match
        ]
        return self.scan(
            name, [PartitionWrite(name, load_id, "") for load_id in load_ids]
        )

    def scan(
        self,
        name: str,
        writes: Sequence[PartitionWrite],
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read all rows in the given partition writes, including superseded rows, with their ``load`` ID."""
        table = self.tables[name]
        schema = StructType.fromDDL(f"{table.schema}, load string")
        if not writes:
            return self.spark.range(1).select().to(schema).limit(0)
        columns = list(schema.names)
        paths = [f"{self.folder.uri}/{write.path}" for write in writes]
        if table.buckets:
            schema.add("bucket", "integer")
        rows = self.format.read(self.spark, f"{self.folder.uri}/{name}", paths, schema)
        if table.buckets and buckets is not None:
            rows = rows.filter(col("bucket").isin(*buckets))
        return rows.selectExpr(*columns)

    def write(self, target: PartitionWrite, rows: DataFrame) -> WriteMetrics:
        """Write and count a load's ``rows`` for one table. They are not visible to readers until committed."""
        table = self.tables[target.table]
        metrics = WriteMetrics(rows, rows=F.count("*"))
        rows = metrics.rows
        partition_cols = table.partition
        if table.buckets:
            rows = rows.withColumn("bucket", table.bucket())
            partition_cols = [table.partition, "bucket"]
        if table.clustered_by:
            rows = rows.sortWithinPartitions(table.partition, table.clustered_by)
        enable_concurrent_writers(rows.sparkSession)
        with small_splits(rows.sparkSession):
            self.format.write(rows, f"{self.folder.uri}/{target.path}", partition_cols)
        return metrics

    @contextmanager
    def load(self, label: str | None = None) -> Iterator[Load]:
        """Open a load and commit its writes if the block exits without an error. ``label`` describes its purpose."""
        load = Load(self)
        yield load
        self._commit(
            Commit(
                load.number,
                label,
                load.kept + load.written,
                load.written,
                load.row_counts(),
            )
        )

    def compact(self, max_writes: int = 1) -> None:
        """Rewrite each partition with more than ``max_writes`` writes as a single write, dropping superseded rows."""
        load = Load(self)
        for name in self.tables:
            if fragmented_partitions := self._scattered(name, max_writes):
                load.overwrite(
                    name, self.read(name, fragmented_partitions), fragmented_partitions
                )
        if (writes := self._still_needed(load.kept + load.written)) != list(
            load.base.pieces
        ):
            self._commit(
                Commit(
                    load.number,
                    load.base.label,
                    writes,
                    load.base.written,
                    load.base.row_counts,
                )
            )

    def obsolete_folders(self) -> list[str]:
        """List folders that were replaced by compaction or belong to loads that can no longer be committed."""
        return [
            f"{self.folder.uri}/{name}"
            for name in self._unused_since(self.last_commit())
        ]

    def vacuum(self, grace_period: timedelta) -> list[StaleEntry]:
        """Delete folders and commit files obsolete for at least ``grace_period``, and report all obsolete entries.

        Only entries written by this process are deleted; others are reported as `RELEASABLE`. In-progress loads are
        never affected.
        """
        commit_numbers = self._commit_numbers()
        cutoff = datetime.now(UTC) - grace_period
        cutoff_index = bisect_right(
            commit_numbers,
            cutoff,
            key=lambda number: self.folder.modified_at(_commit_file_path(number)),
        )
        # Any reader still within the grace period started from this commit or a later one.
        oldest_retained_commit = (
            self._read_commit(commit_numbers[cutoff_index - 1])
            if cutoff_index
            else Commit()
        )
        stale_entries = []
        for name in [
            *self._unused_since(oldest_retained_commit),
            *map(_commit_file_path, commit_numbers[:cutoff_index][:-1]),
        ]:
            size_bytes = self.folder.size_bytes(name)
            stale_entries.append(
                StaleEntry(
                    name, size_bytes, FREED if self.folder.release(name) else RELEASABLE
                )
            )
        unused_paths = {
            *self._unused_since(self.last_commit()),
            *map(_commit_file_path, commit_numbers[:-1]),
        }
        in_grace_paths = sorted(unused_paths - {entry.path for entry in stale_entries})
        stale_entries += (
            StaleEntry(name, self.folder.size_bytes(name), IN_GRACE)
            for name in in_grace_paths
        )
        return [
            entry._replace(path=f"{self.folder.uri}/{entry.path}")
            for entry in stale_entries
        ]

    def _unused_since(self, commit: Commit) -> list[str]:
        """List load and partition folders that are not referenced by this commit or any later one."""
        referenced_writes = {*commit.pieces, *commit.written}
        referenced_loads = {(write.table, write.load) for write in referenced_writes}
        unused_paths = []
        for name in sorted(self.tables.keys() & self.folder.children("")):
            for folder in sorted(self.folder.children(name)):
                match = _LOAD_FOLDER.fullmatch(folder)
                if not match or int(match[2]) > commit.number:
                    continue
                if (name, match[1]) not in referenced_loads:
                    unused_paths.append(f"{name}/{folder}")
                elif self.tables[name].partition:
                    writes = (
                        PartitionWrite(name, match[1], child)
                        for child in self.folder.children(f"{name}/{folder}")
                    )
                    unused_paths += sorted(
                        write.path
                        for write in writes
                        if "=" in write.subfolder and write not in referenced_writes
                    )
        return unused_paths

    def _commit_numbers(self) -> list[int]:
        return sorted(
            int(name[:-5])
            for name in self.folder.children("_commits")
            if _COMMIT_NAME.fullmatch(name)
        )

    def _read_commit(self, number: int) -> Commit:
        state = json.loads(self.folder.read_text(_commit_file_path(number)))
        active_writes, last_load_writes = (
            [PartitionWrite(*fields) for fields in state[name]]
            for name in ("pieces", "written")
        )
        return Commit(
            number,
            state["label"],
            active_writes,
            last_load_writes,
            state.get("row_counts", {}),
        )

    def _commit(self, commit: Commit) -> None:
        # Compare commit numbers, since the file of a conflicting commit may already have been vacuumed.
        if self.last_commit().number >= commit.number:
            raise FileExistsError(
                f"Another writer has committed to {self.folder.uri} meanwhile."
            )
        self.folder.create_text(
            _commit_file_path(commit.number), json.dumps(asdict(commit))
        )

    def _scattered(self, name: str, max_writes: int) -> Partitions:
        counts = Counter(write.partition for write in self._read_for(name))
        return {partition for partition, count in counts.items() if count > max_writes}

    def _read_for(self, name: str) -> list[PartitionWrite]:
        """Return the partition writes that must be scanned to read this table."""
        return [write for write in self.last_commit().pieces if write.table == name]

    def _still_needed(self, writes: list[PartitionWrite]) -> list[PartitionWrite]:
        return writes

    def _current(
        self,
        name: str,
        writes: Sequence[PartitionWrite],
        rows: DataFrame,
        commit: Commit,
    ) -> DataFrame:
        key = self.tables[name].key
        if not key or len({write.partition for write in writes}) == len(writes):
            return rows
        recency_rank = row_number().over(Window.partitionBy(*key).orderBy(desc("load")))
        return rows.withColumn("age", recency_rank).filter(col("age") == 1).drop("age")


class Load:
    """A transaction of uncommitted writes. Each write returns the stored rows for use by downstream tables."""

    def __init__(self, store: Store):
        self.store = store
        self.base = store.last_commit()
        self.number = self.base.number + 1
        # IDs sort in commit order; the random suffix keeps a retry from colliding with an earlier attempt's files.
        self.id = f"{self.number:09d}-{uuid.uuid4().hex[:8]}"
        self.kept = list(self.base.pieces)
        self.written: list[PartitionWrite] = []
        self._tallies: dict[str, Callable[[], dict]] = {}

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows, or upsert them if the table has a key. Call at most once per table and load."""
        store, table = self.store, self.store.tables[name]
        target = PartitionWrite(name, self.id, "")
        store.folder.claim(target.path.rstrip("/"))
        metrics = store.write(
            target, rows.selectExpr(*StructType.fromDDL(table.schema).names)
        )
        writes = [target]
        if table.partition:
            writes = [
                PartitionWrite(name, self.id, child)
                for child in store.folder.children(target.path)
                if "=" in child
            ]
        self.written.extend(writes)
        stored_df = store.scan(name, writes).drop("load")
        self._tallies[name] = (
            partial(metrics.figures, stored_df) if writes else partial(dict, rows=0)
        )
        return stored_df

    def row_counts(self) -> dict[str, int]:
        """Return the number of rows written to each table so far, based on the write metrics."""
        return {
            name: get_metrics()["rows"]
            for name, get_metrics in sorted(self._tallies.items())
        }

    def append_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Append to several tables concurrently."""
        tasks = (partial(self.append, name, rows) for name, rows in tables.items())
        return dict(zip(tables, run_concurrently(self.store.spark, *tasks)))

    def overwrite(
        self, name: str, rows: DataFrame, partitions: Partitions | None = None
    ) -> DataFrame:
        """Overwrite the given partitions, or the whole table, with ``rows``."""
        self.kept = [write for write in self.kept if not write.is_in(name, partitions)]
        return self.append(name, rows)


class RunStore(Store):
    """A store whose loads replace entire runs, at a cost that depends only on the new rows.

    A load writes tombstones for the runs it replaces to ``replaced_runs``, or to ``replaced_runs_of_<table>`` if only
    one table is affected, and readers filter out the earlier rows of those runs. Compaction drops tombstones that no
    longer mask any rows. Tables in ``clustered`` support efficient reads of a single instance.

    ``bucketed`` maps tables to the bucket count for new loads, for use by `read_by_run`. A count of 0 disables
    bucketing, and None reuses the count of the table's latest load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        file_format: str = "parquet",
        clustered: Collection[str] = (),
        bucketed: Mapping[str, int | None] | None = None,
    ):
        self.bucketed = dict(bucketed or {})
        if any(self.bucketed.values()) and file_format != "parquet":
            raise ValueError("Only Parquet tables can be bucketed.")
        self.schemas = dict(schemas)
        tombstone_schemas = dict.fromkeys(
            map(_tombstone_table_name, (None, *schemas)), RUN_SCHEMA
        )
        tables = {
            name: Table(schema)
            for name, schema in (self.schemas | tombstone_schemas).items()
        }
        tables |= {
            name: Table(schemas[name], clustered_by="instance") for name in clustered
        }
        super().__init__(spark, root, tables, file_format)

    @contextmanager
    def read_by_run(
        self, name: str, partitions: Partitions | None = None
    ) -> Iterator[tuple[DataFrame, DataFrame | None]]:
        """Yield the rows of `read` split by run into a non-colocated DataFrame and a colocated one (or None).

        The colocated rows (see `operators.placement`) are only valid inside the block. The non-colocated rows come from
        hot runs and from loads whose bucket count differs from that of the latest bucketed load.
        """
        commit = self.last_commit()
        schema = self.tables[name].schema
        writes = [write for write in commit.pieces if write.is_in(name, partitions)]
        bucket_counts = {
            load_id: self._bucket_count(name, load_id)
            for load_id in sorted({write.load for write in writes})
        }
        num_buckets = next(filter(None, reversed(bucket_counts.values())), None)
        bucketed_writes = [
            write
            for write in writes
            if write.partition and bucket_counts[write.load] == num_buckets
        ]
        non_colocated_df = self.scan(
            name, [write for write in writes if write not in bucketed_writes]
        )
        if not bucketed_writes:
            yield self._current(name, writes, non_colocated_df, commit).drop(
                "load"
            ), None
            return
        base_path = f"{self.folder.uri}/{name}"
        paths = [f"{self.folder.uri}/{write.path}" for write in bucketed_writes]
        read_schema = StructType.fromDDL(f"{schema}, load string, {SETTLED} boolean")
        hot_runs_df = (
            self.format.read(self.spark, base_path, paths, read_schema)
            .filter(~col(SETTLED))
            .drop(SETTLED)
        )
        with open_settled(
            self.spark,
            base_path,
            [(w.load, w.partition) for w in bucketed_writes],
            schema,
            num_buckets,
        ) as colocated_df:
            split_dfs = non_colocated_df.unionByName(hot_runs_df), colocated_df
            yield tuple(
                self._current(name, writes, rows, commit).drop("load")
                for rows in split_dfs
            )

    def write(self, target: PartitionWrite, rows: DataFrame) -> WriteMetrics:
        num_buckets = self.bucketed.get(target.table, 0)
        if num_buckets is None and (
            load_ids := [
                w.load for w in self.last_commit().pieces if w.table == target.table
            ]
        ):
            num_buckets = self._bucket_count(target.table, max(load_ids))
        if not num_buckets:
            return super().write(target, rows)
        metrics = write_bucketed(rows, f"{self.folder.uri}/{target.path}", num_buckets)
        self.folder.create_text(
            _bucket_file_path(target.table, target.load), str(num_buckets)
        )
        return metrics

    def last_row_counts(self) -> dict[str, int]:
        """Return the latest load's row count per table from the commit metadata, without scanning any data."""
        return {
            name: count
            for name, count in self.last_commit().row_counts.items()
            if name in self.schemas
        }

    @contextmanager
    def replacing(self, runs_df: DataFrame, label: str | None = None) -> Iterator[Load]:
        """Open a load that supersedes the runs in ``runs_df`` in every table, even where it writes no new rows."""
        with self.load(label) as load:
            yield load
            self.retire(load, runs_df)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace exactly the runs present in ``rows``, in this table only."""
        with self.load() as load:
            self.retire(load, load.append(name, rows), name)

    def retire(self, load: Load, runs_df: DataFrame, table: str | None = None) -> None:
        """Write tombstones for the runs that ``load`` replaces, in one table or in all. New weeks need no tombstones."""
        if stored_weeks := {
            write.partition for write in load.kept if table in (None, write.table)
        }:
            needs_tombstone = col("week").isin(*stored_weeks) | col("week").isNull()
            load.append(
                _tombstone_table_name(table),
                runs_df.filter(needs_tombstone).select(*RUN_KEYS).distinct(),
            )

    def purge(self, retention: RetentionCutoffs | None = None) -> None:
        """Commit a snapshot without superseded or expired rows, so that no tombstones are needed.

        Only partition writes that mix such rows with live rows are rewritten. This is a no-op if nothing needs purging.
        """
        load = Load(self)
        stale_writes_per_table = run_concurrently(
            self.spark,
            *(partial(self._salvage, load, name, retention) for name in self.schemas),
        )
        stale_writes = set().union(*stale_writes_per_table)
        active_writes = [
            write
            for write in load.kept
            if write.table in self.schemas and write not in stale_writes
        ] + load.written
        last_load_writes = [
            write for write in load.base.written if write.table in self.schemas
        ]
        if not set(last_load_writes) <= set(active_writes):
            # The last load is no longer intact, so clear its metadata to keep its step from being treated as complete.
            self._commit(Commit(load.number, None, active_writes))
        elif active_writes != load.kept:
            self._commit(
                Commit(
                    load.number,
                    load.base.label,
                    active_writes,
                    last_load_writes,
                    load.base.row_counts,
                )
            )

    def _salvage(
        self, load: Load, name: str, retention: RetentionCutoffs | None
    ) -> list[PartitionWrite]:
        """Return the partition writes containing superseded or expired rows, and copy their live rows to ``load``."""

        def read_live_rows(writes: list[PartitionWrite]) -> DataFrame:
            rows = self._current(name, writes, self.scan(name, writes), load.base)
            return retention.survivors(rows) if retention else rows

        table_writes = [write for write in load.kept if write.table == name]
        tombstones = sorted(
            _applicable_tombstones(name, table_writes, load.kept),
            key=lambda write: write.load,
        )
        latest_tombstone_loads = {write.partition: write.load for write in tombstones}
        candidates = [
            w
            for w in table_writes
            if w.load < latest_tombstone_loads.get(w.partition, "")
            or (retention and retention.may_reach(w))
        ]
        if not candidates:
            return []
        # This scans only the instance column and collects one row per partition write.
        stored_df, live_df = (
            rows.select("load", "week")
            for rows in (self.scan(name, candidates), read_live_rows(candidates))
        )
        combined_df = stored_df.withColumn("stays", lit(False)).union(
            live_df.withColumn("stays", lit(True))
        )
        counts = (
            combined_df.groupBy("load", "week")
            .agg(count_if("stays"), count_if(~col("stays")))
            .collect()
        )
        remaining_counts = {
            (load_id, week): remaining
            for load_id, week, remaining, total in counts
            if remaining < total
        }
        if partially_stale := [
            write
            for write in candidates
            if remaining_counts.get((write.load, write.partition))
        ]:
            load.append(name, read_live_rows(partially_stale))
        return [
            write
            for write in candidates
            if (write.load, write.partition) in remaining_counts
        ]

    def _bucket_count(self, name: str, load_id: str) -> int:
        path = _bucket_file_path(name, load_id)
        return int(self.folder.read_text(path)) if self.folder.exists(path) else 0

    def _read_for(self, name: str) -> list[PartitionWrite]:
        # Tombstones are never rewritten: under a later load ID, they would mask the rows they were committed with.
        writes = super()._read_for(name) if name in self.schemas else []
        return writes + _applicable_tombstones(name, writes, self.last_commit().pieces)

    def _still_needed(self, writes: list[PartitionWrite]) -> list[PartitionWrite]:
        active_tombstones = {
            write
            for name in self.schemas
            for write in _applicable_tombstones(name, writes, writes)
        }
        return [
            write
            for write in writes
            if write.table in self.schemas or write in active_tombstones
        ]

    def _current(
        self,
        name: str,
        writes: Sequence[PartitionWrite],
        rows: DataFrame,
        commit: Commit,
    ) -> DataFrame:
        tombstones = _applicable_tombstones(name, writes, commit.pieces)
        row_key, tombstone_key = (
            (col(RUN_KEY), run_key())
            if is_colocated(rows)
            else (struct(*RUN_KEYS), struct(*RUN_KEYS))
        )
        for table in sorted({write.table for write in tombstones}):
            tombstones_df = self.scan(
                table, [write for write in tombstones if write.table == table]
            )
            replaced_runs_df = tombstones_df.select(
                tombstone_key.alias("run"), col("load").alias("since")
            )
            rows = rows.join(
                replaced_runs_df,
                (row_key == col("run")) & (col("load") < col("since")),
                "left_anti",
            )
        return rows


def _tombstone_table_name(table: str | None) -> str:
    return f"replaced_runs_of_{table}" if table else "replaced_runs"


def _applicable_tombstones(
    table: str, writes: Sequence[PartitionWrite], candidates: Sequence[PartitionWrite]
) -> list[PartitionWrite]:
    """Return the tombstones in ``candidates`` that may mask rows in the given partition writes of a table."""
    first_loads = {
        write.partition: write.load
        for write in sorted(writes, reverse=True)
        if write.table == table
    }
    tombstones = (
        write
        for write in candidates
        if write.table in map(_tombstone_table_name, (None, table))
    )
    return [
        write
        for write in tombstones
        if write.load > first_loads.get(write.partition, write.load)
    ]


def _bucket_file_path(table: str, load_id: str) -> str:
    return f"{table}/load={load_id}/_buckets"


def _commit_file_path(number: int) -> str:
    return f"_commits/{number:09d}.json"
