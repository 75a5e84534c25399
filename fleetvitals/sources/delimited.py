"""Parse delimited text files, each according to its own header.

Spark's CSV source applies one header to all files and maps cells by position, which silently misaligns a file whose
columns are in a different order. Here each file is a row with a ``content`` column that is split into records and cells
by RFC 4180 regular expressions, so any number of files with different schemas can be read in one stage, in file order.

A large file may be split into chunks (see `pieces`), each starting with the header and carrying the file-level totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from fleetvitals.runtime import with_columns_evaluated_once

# In these patterns the comma is a placeholder for the file's delimiter. A quote is special only at the start of a cell.
_CELL_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_QUOTED_CELL_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)"'


def split_files(files: DataFrame, detect_tabs: bool = False) -> DataFrame:
    """Replace ``content`` with ``header`` (parsed cells), ``records`` (unparsed data records) and ``delimiter``.

    ``record_count`` covers the whole file, and ``cut_off`` flags files with an odd number of quotes as truncated. With
    ``detect_tabs``, a file whose header line contains no comma is treated as tab-separated. Empty lines and a leading
    byte-order mark are skipped.
    """
    content = col("content")
    delimiter = detect_delimiter(content, detect_tabs)
    parsed_df = with_columns_evaluated_once(
        files,
        delimiter=delimiter,
        records=regexp_extract_all(
            regexp_replace(content, "^\ufeff", ""),
            substitute_delimiter(RECORD_PATTERN, delimiter),
            0,
        ),
        cut_off=_coalesce_if_chunked(files, "file_quotes", count_quotes(content)) % 2
        == 1,
    ).drop("content")
    header = coalesce(parse_cells(get("records", 0)), array().cast("array<string>"))
    split_df = with_columns_evaluated_once(parsed_df, header=header).withColumn(
        "records", F.slice("records", 2, size("records"))
    )
    return split_df.withColumn(
        "record_count",
        _coalesce_if_chunked(files, "file_records", size("records").cast("bigint")),
    )


def detect_delimiter(content: Column, detect_tabs: bool) -> Column:
    comma_header_pattern = "^\ufeff?[\r\n]*+[^,\r\n]*+,"
    return (
        when(content.rlike(comma_header_pattern), ",").otherwise("\t")
        if detect_tabs
        else lit(",")
    )


def substitute_delimiter(pattern: str, delimiter: Column) -> Column:
    return replace(lit(pattern), lit(","), delimiter)


def count_quotes(content: Column) -> Column:
    return octet_length(content) - octet_length(replace(content, lit('"')))


def has_pieces(files: DataFrame) -> bool:
    return "file_records" in files.columns


def one_row_per_file(files: DataFrame) -> DataFrame:
    """Keep only the first chunk of each file, for file-level reporting."""
    return files.filter(col("piece") == 0) if has_pieces(files) else files


def explode_records(files: DataFrame) -> DataFrame:
    """Explode the output of `split_files` into one row per record, with its ``row_no`` and ``cells``."""
    passthrough_columns = [column for column in files.columns if column != "records"]
    records_df = files.select(
        *passthrough_columns, posexplode("records").alias("row_no", "record")
    )
    row_offset = _coalesce_if_chunked(files, "lines_before", lit(0).cast("bigint"))
    records_df = records_df.withColumn("row_no", row_offset + col("row_no") + 1)
    return with_columns_evaluated_once(
        records_df, cells=parse_cells(col("record"))
    ).drop("record")


def parse_cells(record: Column) -> Column:
    """Split a record into an array of unquoted cells."""
    delimiter = col("delimiter")
    raw_cells = regexp_extract_all(
        concat(delimiter, record),
        substitute_delimiter(f",({_CELL_PATTERN})", delimiter),
        1,
    )
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, delimiter, -1)
    )


def has_column(*names: str) -> Column:
    """Return whether the header contains any of these names."""
    return arrays_overlap("header", lit(list(names)))


def column_index(names: Sequence[str]) -> Column:
    """Return the index in ``cells`` of the first of these names found in the header, or null if none is found."""
    matched_name = get(array_intersect(lit(list(names)), "header"), 0)
    return (array_position("header", matched_name) - 1).cast("int")


def last_column_index(name: str) -> Column:
    """Return the index in ``cells`` of the last column with this name. The name must be in the header."""
    return (size("header") - array_position(reverse("header"), name)).cast("int")


def _coalesce_if_chunked(files: DataFrame, column: str, default: Column) -> Column:
    return coalesce(column, default) if has_pieces(files) else default


def _unquote(cell: Column) -> Column:
    unquoted = replace(
        regexp_replace(cell, _QUOTED_CELL_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).otherwise(cell)
