"""List and read directory trees as DataFrames.

Spark's file sources hold the whole listing in one process, and skip empty files and names that start with an
underscore. The manifests must account for every file, so listing and reading are distributed across tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
    zeroifnull,
)

from fleetvitals.runtime import checkpoint, materialize, measured
from fleetvitals.sources import pieces, task_io
from fleetvitals.sources.folders import Folder

CHUNK_SIZE_CONF = "spark.fleetvitals.filePieceBytes"

_DEFAULT_CHUNK_BYTES = 16 * 2**20
_BYTES_PER_TASK = 256 * 2**20
# Opening a file or listing a folder costs about as much as processing this many bytes.
_BYTES_PER_CALL = 128 * 2**10


class UnreadableFiles(NamedTuple):
    """The ``files`` that could not be opened, and their count (``number``) as observed when the list was written."""

    files: DataFrame
    number: int

    @classmethod
    def counted(cls, files: DataFrame, number: int) -> UnreadableFiles:
        # A literal filter lets the optimizer prune an empty DataFrame from every downstream plan.
        return cls(files.filter(lit(number > 0)), number)


def list_root(spark: SparkSession, root: str) -> DataFrame:
    """List the entries directly under ``root``, with ``path``, ``is_folder``, ``size_bytes`` and ``modified_at``."""
    return _list_entries(
        spark.range(1, numPartitions=1).select(lit("").alias("path")), root
    )


def list_files(folders: DataFrame, root: str) -> DataFrame:
    """List the files directly under each folder in the ``path`` column. Missing folders produce no rows."""
    return _list_folders(folders, root).filter(~col("is_folder")).drop("is_folder")


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root``, breadth first."""
    folder_count = count_if("is_folder")
    level, stats = measured(list_root(spark, root), checkpoint, folders=folder_count)
    entries = level
    while stats["folders"]:
        level, stats = measured(
            _list_folders(level.filter("is_folder"), root),
            checkpoint,
            folders=folder_count,
        )
        entries = entries.union(level)
    return entries.filter(~col("is_folder")).drop("is_folder")


def filter_existing_folders(folders: DataFrame, root: str) -> DataFrame:
    """Keep the rows whose ``path`` is an existing folder under ``root``, including empty folders."""
    uri = Folder(folders.sparkSession, root).uri

    @arrow_udf("boolean")
    def exists(paths: pa.Array) -> pa.Array:
        fs, base_path = task_io.resolve_filesystem(uri)
        return pa.array(
            [
                task_io.list_folder(fs, f"{base_path}/{path}") is not None
                for path in paths.to_pylist()
            ]
        )

    return folders.filter(exists.asNondeterministic()("path"))


def whole_file_columns() -> dict[str, Column]:
    """Return the chunk metadata columns that `with_content` adds for an unsplit file."""
    return {
        "piece": lit(0),
        "lines_before": lit(0).cast("bigint"),
        "head": lit(None).cast("string"),
    }


def with_content(
    files: DataFrame, root: str, split_mode: Column | None = None
) -> DataFrame:
    """Add ``content`` (the file's text, or null if unreadable) and ``readable`` (which only opens the file).

    Both are evaluated last, so a small file dropped by a downstream filter on other columns is never opened. Where
    ``split_mode`` is one of the modes in `pieces`, a large file becomes one row per chunk, with the columns of
    `pieces.chunk_files`. Reading it is all-or-nothing: an error is raised if the file disappears after being split.
    """
    spark = files.sparkSession
    uri = Folder(spark, root).uri
    chunk_bytes = get_chunk_size(spark)

    @arrow_udf("string")
    def read(
        ranges: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return task_io.read_texts(uri, ranges)

    zero = lit(0).cast("bigint")
    start = col("start")
    content = read("path", "header_bytes", start, "end")
    large_file_mode = when(col("size_bytes") > chunk_bytes, split_mode).cast("string")
    # Materialize the listing so that every step and task retry sees the same files.
    files, stats = measured(
        files.withColumn("cut", large_file_mode),
        files=count("*"),
        large=count("cut"),
        size=zeroifnull(F.sum("size_bytes")),
    )
    num_tasks = _estimate_num_tasks(
        spark, stats["files"] + stats["size"] // chunk_bytes, stats["size"]
    )
    full_range = {"header_bytes": zero, "start": zero, "end": lit(None).cast("bigint")}
    rows = files.filter(isnull("cut")).withColumns(whole_file_columns() | full_range)
    if stats["large"]:
        large_files = files.filter(isnotnull("cut"))
        chunks = large_files.join(
            materialize(pieces.chunk_files(large_files, uri, chunk_bytes, num_tasks)),
            ["path", "cut"],
        )
        rows = rows.unionByName(chunks, allowMissingColumns=True)
        content = coalesce(
            content, when(isnotnull("cut") & start.isNotNull(), _unreadable())
        )
    content_columns = {
        "content": content,
        "readable": read("path", zero, start, start).isNotNull(),
    }
    return (
        rows.repartition(num_tasks, "path", "piece")
        .withColumns(content_columns)
        .drop("cut", *full_range)
    )


def get_chunk_size(spark: SparkSession) -> int:
    """Return the size in bytes above which a file is split into chunks."""
    return int(spark.conf.get(CHUNK_SIZE_CONF, str(_DEFAULT_CHUNK_BYTES)))


def split_into_chunks(
    files: DataFrame, split_mode: str, large_bytes: int | None
) -> DataFrame:
    """Split files whose ``content`` is already loaded, as `with_content` would. Only large files are shuffled.

    ``large_bytes`` is the total size of the large files. If there are none, the plan is left unchanged.
    """
    if not large_bytes:
        return files
    spark = files.sparkSession
    chunk_bytes = get_chunk_size(spark)
    is_large = zeroifnull("size_bytes") > chunk_bytes
    chunks = pieces.chunk_texts(files.filter(is_large), split_mode, chunk_bytes)
    chunks = chunks.repartition(
        _estimate_num_tasks(spark, large_bytes // chunk_bytes + 1, large_bytes),
        "path",
        "piece",
    )
    return files.filter(~is_large).unionByName(chunks, allowMissingColumns=True)


def required_content() -> Column:
    """Return the ``content`` column, failing the query if a file is unreadable."""
    return coalesce("content", _unreadable())


def _unreadable() -> Column:
    return raise_error(format_string("%s cannot be read.", "path"))


def _list_folders(folders: DataFrame, root: str) -> DataFrame:
    paths, stats = measured(folders.select("path"), checkpoint, count=count("*"))
    return _list_entries(
        paths.repartition(
            _estimate_num_tasks(paths.sparkSession, stats["count"], 0), "path"
        ),
        root,
    )


def _list_entries(folders: DataFrame, root: str) -> DataFrame:
    uri = Folder(folders.sparkSession, root).uri
    return folders.mapInArrow(
        lambda batches: task_io.list_entries(uri, batches), task_io.ENTRY_SCHEMA
    )


def _estimate_num_tasks(spark: SparkSession, num_calls: int, size_bytes: int) -> int:
    """Estimate the task count from I/O cost. Spark would use the size of the path strings and create far too few."""
    cost_bytes = size_bytes + num_calls * _BYTES_PER_CALL
    return max(
        min(num_calls, spark.sparkContext.defaultParallelism),
        cost_bytes // _BYTES_PER_TASK + 1,
    )
