"""File I/O inside Spark tasks using Arrow file systems (local, HDFS, S3, GCS and Azure).

This module is pickled by value and shipped to the executors with each task, so it must not import other library modules.
"""

from __future__ import annotations

import errno
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, modified_at timestamp"
)

_BATCH_CHARACTERS = 32 * 2**20
_SEARCH_BYTES = 2**16
# Maximum string size supported by both Arrow and Spark.
_MAX_TEXT_BYTES = 2**31 - 2**10
_LINE_END = re.compile(rb"\r\n?|\n")


class RecordTooLongError(ValueError):
    """Raised when a single line or record exceeds the maximum string size."""


def list_entries(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the contents of each folder in the ``path`` column. Input and output paths are relative to ``root``."""
    files, base_path = resolve_filesystem(root)
    for batch in batches:
        for folder in batch["path"].to_pylist():
            if entries := list_folder(files, f"{base_path}/{folder}"):
                yield pa.record_batch(
                    {
                        "path": [
                            posixpath.join(folder, entry.base_name) for entry in entries
                        ],
                        "is_folder": [not entry.is_file for entry in entries],
                        "size_bytes": pa.array(
                            [entry.size for entry in entries], pa.int64()
                        ),
                        "modified_at": pa.array(
                            [entry.mtime for entry in entries],
                            pa.timestamp("us", "UTC"),
                        ),
                    }
                )


def list_folder(files: fs.FileSystem, folder: str) -> list[fs.FileInfo] | None:
    """List a folder non-recursively, or return None if it does not exist."""
    try:
        return files.get_file_info(fs.FileSelector(folder))
    except OSError as error:
        if not isinstance(error, FileNotFoundError) and error.errno not in (
            errno.ENOTDIR,
            errno.ENAMETOOLONG,
        ):
            raise
        return None


def read_texts(
    root: str, batches: Iterator[tuple[pa.Array, ...]]
) -> Iterator[pa.Array]:
    """Read the header and byte range of each (path, header size, start, end) row as text. A null end means EOF.

    Invalid UTF-8 bytes are replaced. The text is null if the start is null or `try_read_file` cannot read the file.
    """
    files, base_path = resolve_filesystem(root)
    for columns in batches:
        texts, buffered_chars = [], 0
        for path, header_bytes, start, end in zip(
            *(column.to_pylist() for column in columns)
        ):
            if buffered_chars > _BATCH_CHARACTERS:
                yield pa.array(texts, pa.string())
                texts, buffered_chars = [], 0
            read_args = (f"{base_path}/{path}", _read_text, header_bytes, start, end)
            texts.append(None if start is None else try_read_file(files, *read_args))
            buffered_chars += len(texts[-1] or "")
        yield pa.array(texts, pa.string())


def iter_parquet_batches(location: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of up to ``rows`` rows from a Parquet file, or from a folder's Parquet files in name order."""
    files, base_path = resolve_filesystem(location)
    paths = (
        [base_path]
        if files.get_file_info(base_path).is_file
        else [entry.path for entry in list_folder(files, base_path)]
    )
    for path in sorted(path for path in paths if path.endswith(".parquet")):
        with files.open_input_file(path) as file:
            yield from pq.ParquetFile(file).iter_batches(rows, use_threads=False)


@contextmanager
def replacing_file(files: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` on success, so failed or duplicate task attempts are safe."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    files.create_dir(posixpath.dirname(path))
    with files.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as stream:
        yield stream
    files.move(temp_path, path)


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, location = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(location, safe='/:@')}"
    )


def try_read_file(
    files: fs.FileSystem, path: str, read_fn: Callable[..., Any], *args: object
) -> Any:
    """Open the file and return the result of calling ``read_fn`` on it.

    Returns None if the file is missing, access is denied or `RecordTooLongError` is raised. Other errors fail the task,
    so that Spark retries it.
    """
    try:
        with files.open_input_file(path) as file:
            return read_fn(file, *args)
    except (FileNotFoundError, NotADirectoryError, PermissionError, RecordTooLongError):
        return None


def read_bytes(file: pa.NativeFile, start: int, end: int) -> bytes:
    if end - start > _MAX_TEXT_BYTES:
        raise RecordTooLongError
    return file.read_at(end - start, start) if end > start else b""


def find_line_start(file: pa.NativeFile, offset: int, limit: int | None = None) -> int:
    """Return the position of the first line start at or after ``offset``, or the file size if there is none.

    If no line starts before ``limit``, the search may stop early and return a position at or after ``limit``.
    """
    if not offset:
        return 0
    for position in range(
        offset - 1, min(file.size(), limit or file.size()), _SEARCH_BYTES
    ):
        # Read one extra byte to detect a CRLF that spans the block boundary.
        match = _LINE_END.search(file.read_at(_SEARCH_BYTES + 1, position))
        if match and match.start() < _SEARCH_BYTES:
            return position + match.end()
    return file.size()


def _read_text(
    file: pa.NativeFile, header_bytes: int, start: int, end: int | None
) -> str:
    body = read_bytes(file, start, file.size() if end is None else end)
    return (read_bytes(file, 0, header_bytes) + body).decode(errors="replace")
