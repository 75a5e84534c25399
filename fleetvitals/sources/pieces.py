"""Split large files into chunks aligned to line, record or log entry boundaries, so tasks can parse them in parallel.

Whether a CSV line starts a record depends on every preceding quote. Each byte range is therefore parsed speculatively
for both initial states, outside and inside a quoted cell, and a prefix scan over the small per-range summaries selects
the correct one. For a well-formed file this equals the running quote parity, but it also tolerates stray quotes within
a cell.

The scanning code is serialized to the executors with each task. A file stored as a single table row needs no scan: the
task that reads the row splits it in one pass using built-in expressions, and leaves cell parsing to downstream tasks.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count_if,
    element_at,
    every,
    explode,
    floor,
    format_string,
    get,
    greatest,
    isnotnull,
    last,
    lead,
    left,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sequence,
    when,
    zeroifnull,
)

from fleetvitals.runtime import with_columns_evaluated_once
from fleetvitals.sources import task_io
from fleetvitals.sources.delimited import (
    RECORD_PATTERN,
    count_quotes,
    detect_delimiter,
    substitute_delimiter,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Split modes. With RECORDS_OR_TABS, the delimiter is a tab unless the header line contains a comma.
LINES = "lines"
RECORDS = "records"
RECORDS_OR_TABS = "records or tabs"
LOG_ENTRIES = "log entries"
HEAD_LINES = 40

_CHUNK_SCAN_SCHEMA = (
    "readings array<struct<start: bigint, count: bigint, ends_inside: boolean>>, quotes bigint, header_bytes bigint, "
    "head string"
)
_PARSE_CANDIDATE_TYPE = pa.struct(
    {"start": pa.int64(), "count": pa.int64(), "ends_inside": pa.bool_()}
)
_CHUNK_SCAN_FIELDS = {
    "readings": pa.list_(_PARSE_CANDIDATE_TYPE),
    "quotes": pa.int64(),
    "header_bytes": pa.int64(),
    "head": pa.string(),
}
_BEFORE_HEADER = re.compile(rb"(?:\xef\xbb\xbf)?[\r\n]*+")
_CONTAINS_COMMA = re.compile(rb"[^,\r\n]*+,")
_LOG_ENTRY = re.compile(rb"# Time:(?<![^\r\n]# Time:)")
_HEADER_READ_SIZES = (2**16, 2**21, 2**26)
_LINE_PATTERN = r"(?!\z)[^\r\n]*+\r?+\n?+"


def chunk_files(
    files: DataFrame, root: str, chunk_size: int, num_partitions: int
) -> DataFrame:
    """Return one row per chunk (``piece``) of each distinct ``path`` and ``cut``, with ``start`` and ``end`` offsets.

    Prepend the file's first ``header_bytes`` to a CSV chunk to parse it on its own. ``lines_before`` counts the lines
    or records in earlier chunks, while ``file_records`` and ``file_quotes`` are totals for the file. For a file split
    by lines, ``head`` holds its first `HEAD_LINES` lines. An unreadable file yields one chunk with a null ``start``.
    """

    @arrow_udf(_CHUNK_SCAN_SCHEMA)
    def scan_ranges(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        filesystem, base_path = task_io.resolve_filesystem(root)
        for columns in batches:
            results = [
                task_io.try_read_file(
                    filesystem,
                    f"{base_path}/{path}",
                    _scan_byte_range,
                    cut,
                    offset,
                    offset + chunk_size,
                )
                for path, cut, offset in zip(
                    *(column.to_pylist() for column in columns)
                )
            ]
            yield pa.array(results, pa.struct(_CHUNK_SCAN_FIELDS))

    last_index = floor((F.max("size_bytes") - 1) / chunk_size).cast("int").alias("last")
    byte_ranges = (
        files.groupBy("path", "cut")
        .agg(last_index)
        .withColumn("piece", explode(sequence(lit(0), "last")))
    )
    scan_result = scan_ranges.asNondeterministic()(
        "path", "cut", col("piece").cast("bigint") * chunk_size
    )
    scanned = byte_ranges.repartition(num_partitions, "path", "piece").withColumn(
        "found", scan_result
    )
    return _resolve_chunk_boundaries(scanned.select("path", "cut", "piece", "found.*"))


def chunk_texts(files: DataFrame, cut: str, chunk_size: int) -> DataFrame:
    """Split ``content`` by lines or records into one row per ``piece``, with the counts and ``head`` of `chunk_files`.

    The number of lines or records per chunk is the number that start in the first ``chunk_size`` characters. Each CSV
    chunk also includes the file's header.
    """
    content = col("content")
    if cut == LINES:
        record_pattern = lit(_LINE_PATTERN)
        header_pattern = lit("^")
        head = regexp_extract(content, f"^(?:{_LINE_PATTERN}){{0,{HEAD_LINES}}}+", 0)
    else:
        record_pattern = substitute_delimiter(
            rf"{RECORD_PATTERN}[\r\n]*+",
            detect_delimiter(content, cut == RECORDS_OR_TABS),
        )
        header_pattern = format_string("^\ufeff?+[\r\n]*+(?:%s)?+", "unit")
        head = lit(None).cast("string")
    files = files.drop("piece", "lines_before", "head")
    files = with_columns_evaluated_once(
        files,
        unit=record_pattern,
        head=head,
        file_quotes=count_quotes(content).cast("bigint"),
    )
    files = with_columns_evaluated_once(
        files,
        header=regexp_substr(content, header_pattern),
        body=regexp_replace(content, header_pattern, ""),
    )
    records_per_chunk = regexp_count(left("body", lit(chunk_size)), col("unit"))
    files = with_columns_evaluated_once(
        files, each=greatest(records_per_chunk, lit(1)).cast("bigint")
    )
    chunk_bodies = regexp_extract_all(
        "body", format_string(r"(?:%s){1,%d}+|^\z", "unit", "each"), 0
    )
    total_records = (F.size("texts") - 1) * col("each") + regexp_count(
        element_at("texts", -1), col("unit")
    )
    files = with_columns_evaluated_once(
        with_columns_evaluated_once(files, texts=chunk_bodies),
        file_records=total_records,
    )
    chunk_columns = {
        "content": concat_ws("", "header", "text"),
        "lines_before": col("piece") * col("each"),
    }
    chunks = files.select("*", posexplode("texts").alias("piece", "text")).withColumns(
        chunk_columns
    )
    return chunks.drop("unit", "header", "body", "each", "texts", "text")


def _resolve_chunk_boundaries(scanned: DataFrame) -> DataFrame:
    """Select the correct parse candidate per byte range. The window sort is cheap, at roughly 10,000 ranges per TB."""
    file_window = Window.partitionBy("path", "cut").orderBy("piece")
    running_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Each range preserves the quote state, toggles it, or resets it to a value independent of its initial state.
    end_state_from_outside, end_state_from_inside = (
        col("readings")[in_quotes].ends_inside for in_quotes in (0, 1)
    )
    toggle_count = count_if(end_state_from_outside & ~end_state_from_inside)
    reset_state = when(
        end_state_from_outside == end_state_from_inside,
        end_state_from_outside.cast("int") + toggle_count.over(running_window),
    )
    with_state = scanned.withColumns(
        {"settled": reset_state, "file_quotes": F.sum("quotes").over(full_window)}
    )
    in_quotes = (
        zeroifnull(last("settled", ignorenulls=True).over(preceding_window))
        + toggle_count.over(preceding_window)
    ) % 2
    no_later_quote = F.sum("quotes").over(running_window) == col("file_quotes")
    in_quotes = when(no_later_quote & (col("quotes") == 0), 0).otherwise(in_quotes)
    candidate = get(
        "readings", (in_quotes + 2 * no_later_quote.cast("int")).cast("int")
    )
    resolved = with_state.withColumn(
        "reading", when(every(isnotnull("quotes")).over(full_window), candidate)
    )

    return resolved.filter(isnotnull("reading.start") | (col("piece") == 0)).select(
        *("path", "cut", "piece", "header_bytes", "head", "file_quotes"),
        when(isnotnull("reading"), coalesce("reading.start", "header_bytes")).alias(
            "start"
        ),
        lead("reading.start").over(file_window).alias("end"),
        zeroifnull(F.sum("reading.count").over(preceding_window)).alias("lines_before"),
        F.sum("reading.count").over(full_window).alias("file_records"),
    )


def _scan_byte_range(
    file: pa.NativeFile, cut: str, offset: int, next_offset: int
) -> dict:
    """Scan lines starting between two offsets in four cases: outside or inside quotes, with or without a later quote."""
    header_bytes, record_pattern = (
        _header(file, cut) if cut in (RECORDS, RECORDS_OR_TABS) else (0, None)
    )
    start = max(task_io.find_line_start(file, offset, next_offset), header_bytes)
    data = (
        task_io.read_bytes(file, start, task_io.find_line_start(file, next_offset))
        if start < next_offset
        else b""
    )
    header = task_io.read_bytes(file, 0, 0 if offset else header_bytes)
    stats = {
        "quotes": header.count(b'"') + data.count(b'"'),
        "header_bytes": header_bytes,
    }
    if record_pattern:
        candidates = [
            _scan_records(record_pattern, data, start, in_quotes, later_quote=True)
            for in_quotes in (False, True)
        ]
        for in_quotes, candidate in enumerate(candidates[:2]):
            ends_on_boundary = not candidate[2] and data.endswith((b"\r", b"\n"))
            candidates.append(
                candidate
                if ends_on_boundary
                else _scan_records(
                    record_pattern, data, start, bool(in_quotes), later_quote=False
                )
            )
        return {**stats, "readings": candidates}
    if cut == LOG_ENTRIES:
        entry_match = _LOG_ENTRY.search(data)
        return {
            **stats,
            "readings": [
                (
                    (entry_match and start + entry_match.start(), 0, False)
                    if offset
                    else (0, 0, False)
                )
            ]
            * 4,
        }
    line_count = data.count(b"\n") + data.count(b"\r") - data.count(b"\r\n")
    return {
        **stats,
        "readings": [(start if data else None, line_count, False)] * 4,
        "head": _read_head(file),
    }


def _scan_records(
    record_pattern: re.Pattern,
    data: bytes,
    start: int,
    in_quotes: bool,
    later_quote: bool,
) -> tuple[int | None, int, bool]:
    """Return the first record's file offset, the number of records starting in ``data``, and whether the last overruns it.

    Sentinel quotes on either side of ``data`` represent the quotes in the rest of the file. If there is no later quote,
    an unclosed quote is treated as literal text.
    """
    starts = [
        match.start() - in_quotes
        for match in record_pattern.finditer(
            b'"' * in_quotes + data + b'"' * later_quote
        )
    ]
    starts_in_range = [pos for pos in starts if 0 <= pos < len(data)]
    return (
        start + starts_in_range[0] if starts_in_range else None,
        len(starts_in_range),
        later_quote and starts[-1] < len(data),
    )


def _header(file: pa.NativeFile, cut: str) -> tuple[int, re.Pattern]:
    """Return the byte offset of the line after the header record, and the record regex for the file's delimiter."""
    for size in _HEADER_READ_SIZES:
        data = file.read_at(size, 0)
        header_start = _BEFORE_HEADER.match(data).end()
        reached_eof = len(data) < size
        delimiter = (
            "," if cut == RECORDS or _CONTAINS_COMMA.match(data, header_start) else "\t"
        )
        record_pattern = re.compile(RECORD_PATTERN.replace(",", delimiter).encode())
        header_match = record_pattern.match(
            data + b'"' * (not reached_eof), header_start
        )
        if reached_eof or header_match.end() < len(data):
            return (
                task_io.find_line_start(file, header_match.end() + 1)
                if header_match
                else len(data)
            ), record_pattern
    raise task_io.RecordTooLongError


def _read_head(file: pa.NativeFile) -> str:
    end = 0
    for _ in range(HEAD_LINES):
        end = task_io.find_line_start(file, end + 1)
    return task_io.read_bytes(file, 0, end).decode(errors="replace")
