"""A streaming source that discovers new files in given folders, built on Spark's Python data source API.

Spark's built-in file source skips empty files and names that start with an underscore, and lists the whole directory
tree. This source lists only the watched folders. Each batch of new files is recorded in a journal as a numbered Parquet
file, and that number is the offset. A replayed batch therefore contains exactly the same files regardless of their
timestamps, and a poll that finds no new files neither writes anything nor triggers a batch.

The module is pickled by value so that it is available in the Python workers that run the source.
"""

from __future__ import annotations

import hashlib
import posixpath
import sys
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from fleetvitals.runtime import create_scratch_folder
from fleetvitals.sources import task_io
from fleetvitals.sources.folders import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_LISTING_THREADS = 32
_PATH_BATCH_SIZE = 1024
_DIGEST_DTYPE = np.dtype("S16")


def stream_arrivals(
    folders: DataFrame,
    root: str,
    journal: str,
    ending: str = "",
    settle_seconds: float = 0,
    max_files: int = 100_000,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream one row (``path``, ``size_bytes``, ``modified_at``) per new file whose name ends with ``ending``.

    ``folders`` holds the ``path`` of each folder to watch, relative to ``root``; the folders need not exist yet.
    ``journal`` is a folder that must be kept with the query's checkpoint. A file is deferred to a later batch if it
    cannot be opened or was modified within the last ``settle_seconds``. A backlog is processed in batches of at most
    roughly ``max_files`` and ``max_bytes``.
    """
    spark = folders.sparkSession
    spark.dataSource.register(Arrivals)
    watch_list_path = create_scratch_folder(spark)
    folders.select("path").distinct().write.parquet(watch_list_path)
    options = {
        "root": Folder(spark, root).uri,
        "journal": Folder(spark, journal).uri,
        "watched": Folder(spark, watch_list_path).uri,
        "ending": ending,
        "settle_seconds": settle_seconds,
        "max_files": max_files,
        "max_bytes": max_bytes or 256 * 2**20 * spark.sparkContext.defaultParallelism,
    }
    return spark.readStream.format(Arrivals.name()).options(**options).load()


class Arrivals(DataSource):
    """The data source used by `stream_arrivals`."""

    @classmethod
    def name(cls) -> str:
        return "fleetvitals_arrivals"

    def schema(self) -> str:
        return "path string, size_bytes bigint, modified_at timestamp"

    def streamReader(self, schema: StructType) -> ArrivalReader:
        path_options = (
            self.options[name] for name in ("root", "journal", "watched", "ending")
        )
        limits = (
            float(self.options[name])
            for name in ("settle_seconds", "max_files", "max_bytes")
        )
        return ArrivalReader(*path_options, *limits)


@dataclass
class ArrivalReader(DataSourceStreamReader):
    """Stream reader that keeps a 16-byte digest in memory per seen file, for currently watched folders only."""

    root: str
    journal: str
    watched: str
    ending: str
    settle_seconds: float
    max_files: float
    max_bytes: float

    def __post_init__(self):
        self._batches, self._known = 0, None

    def initialOffset(self) -> dict:
        return {"batches": 0}

    def latestOffset(self) -> dict:
        if self._known is None:
            self._recall()
        batch_files, size_bytes = [], 0
        for file in self._new_files():
            batch_files.append(file)
            size_bytes += file["size_bytes"]
            if len(batch_files) >= self.max_files or size_bytes >= self.max_bytes:
                break
        if batch_files:
            with task_io.replacing_file(
                *task_io.resolve_filesystem(self._entry(self._batches))
            ) as stream:
                pq.write_table(pa.Table.from_pylist(batch_files, _ARROW_SCHEMA), stream)
            digests = np.sort(_hash_paths([file["path"] for file in batch_files]))
            self._known = np.insert(
                self._known, np.searchsorted(self._known, digests), digests
            )
            self._batches += 1
        return {"batches": self._batches}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [
            InputPartition(batch_id)
            for batch_id in range(start["batches"], end["batches"])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return task_io.iter_parquet_batches(
            self._entry(partition.value), _PATH_BATCH_SIZE
        )

    def _entry(self, batch_id: int) -> str:
        return f"{self.journal}/{batch_id:09d}.parquet"

    def _recall(self) -> None:
        entries = task_io.list_folder(*task_io.resolve_filesystem(self.journal)) or []
        self._batches = sum(entry.extension == "parquet" for entry in entries)
        folder_digests = np.sort(
            np.concatenate([_hash_paths([]), *map(_hash_paths, self._folders())])
        )
        seen_digests = [_hash_paths([])]
        for batch_id in range(self._batches):
            for batch in self.read(InputPartition(batch_id)):
                paths = batch["path"].to_pylist()
                seen_digests.append(
                    _hash_paths(paths)[
                        _contains_paths(
                            folder_digests, list(map(posixpath.dirname, paths))
                        )
                    ]
                )
        self._known = np.sort(np.concatenate(seen_digests))

    def _folders(self) -> Iterator[list[str]]:
        return (
            batch["path"].to_pylist()
            for batch in task_io.iter_parquet_batches(self.watched, _PATH_BATCH_SIZE)
        )

    def _new_files(self) -> Iterator[dict]:
        (filesystem, base_path), now = (
            task_io.resolve_filesystem(self.root),
            time.time(),
        )

        def is_ready(entry: fs.FileInfo) -> bool:
            recently_modified = abs(now - entry.mtime.timestamp()) < self.settle_seconds
            return not recently_modified and task_io.try_read_file(
                filesystem, entry.path, lambda file: True
            )

        def list_new_files(folder: str) -> list[dict]:
            entries = task_io.list_folder(filesystem, f"{base_path}/{folder}") or []
            candidates = {
                f"{folder}/{e.base_name}": e
                for e in entries
                if e.is_file and e.base_name.endswith(self.ending)
            }
            return [
                {"path": path, "size_bytes": entry.size, "modified_at": entry.mtime}
                for (path, entry), is_seen in zip(
                    candidates.items(), _contains_paths(self._known, list(candidates))
                )
                if not is_seen and is_ready(entry)
            ]

        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            for folders in self._folders():
                for new_files in pool.map(list_new_files, folders):
                    yield from new_files


def _hash_paths(paths: list[str]) -> np.ndarray:
    return np.array(
        [
            hashlib.blake2b(path.encode(), digest_size=_DIGEST_DTYPE.itemsize).digest()
            for path in paths
        ],
        _DIGEST_DTYPE,
    )


def _contains_paths(sorted_digests: np.ndarray, paths: list[str]) -> np.ndarray:
    path_digests = _hash_paths(paths)
    return np.searchsorted(sorted_digests, path_digests) < np.searchsorted(
        sorted_digests, path_digests, "right"
    )
