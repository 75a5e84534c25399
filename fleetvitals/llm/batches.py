"""Helpers for running NumPy and Arrow code over a column in size-bounded batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

_MAX_SLICE_BYTES = 2**19
# Fixed cost added to each row's text size, so that batches of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 128


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to batches of whole texts. Nulls are passed as empty strings, and input is always valid UTF-8."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in bounded_slices(
                pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES,
                _MAX_SLICE_BYTES,
            ):
                yield func(texts[row_slice])

    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and evaluate it twice.
    batch_udf = arrow_udf(process_batches, result_type).asNondeterministic()
    return batch_udf(make_valid_utf8(coalesce(text, lit(""))))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_name = f"record_{uuid.uuid4().hex}"
    df = rows.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each item, followed by the end of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, in the format of `lengths_to_offsets`."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
