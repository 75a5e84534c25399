"""Parse object snapshots: tab-separated files with no header or quoting, named after their dataset.

Both the file-based and line-based readers return *records*: one row per non-blank line, with its run, ``dataset``,
``line_no`` and raw ``cells``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    split,
    when,
    zeroifnull,
)

from fleetvitals.catalog import RUN_KEYS
from fleetvitals.catalog.objects import ALIAS, ALIASED, COLUMNS
from fleetvitals.functions.text import (
    first_match,
    has_text,
    lines,
    lookup,
    remove_suffix,
)
from fleetvitals.runtime import join_lookup

_FILE_EXTENSION = ".tsv"


def parse_known_records(
    object_lines: DataFrame, datasets: Iterable[str] = COLUMNS
) -> DataFrame:
    """Parse the records of the given datasets from a table of ``file_name``, ``line_no`` and ``line``."""
    file_names = [dataset + _FILE_EXTENSION for dataset in datasets]
    if ALIASED + _FILE_EXTENSION not in file_names:
        return _parse_records(
            _with_dataset(object_lines.filter(col("file_name").isin(file_names)))
        )
    return _parse_records(
        resolve_source_files(
            object_lines.filter(
                col("file_name").isin(*file_names, ALIAS + _FILE_EXTENSION)
            )
        )
    )


def parse_unknown_records(object_lines: DataFrame) -> DataFrame:
    """Parse the records of files that match no known dataset, from the same input as `parse_known_records`."""
    file_name = col("file_name")
    is_known = file_name.isin(
        [dataset + _FILE_EXTENSION for dataset in (*COLUMNS, ALIAS)]
    )
    return _parse_records(
        _with_dataset(
            object_lines.filter(file_name.endswith(_FILE_EXTENSION) & ~is_known)
        )
    )


def resolve_source_files(rows: DataFrame) -> DataFrame:
    """Add ``dataset`` to files or lines, dropping the alias file in runs that have the canonical one, even if empty."""
    canonical_rows = rows.filter(col("file_name") == ALIASED + _FILE_EXTENSION)
    superseded_aliases = canonical_rows.select(
        *RUN_KEYS, lit(ALIAS + _FILE_EXTENSION).alias("file_name")
    ).distinct()
    return _with_dataset(
        join_lookup(rows, superseded_aliases, [*RUN_KEYS, "file_name"], "left_anti")
    )


def parse_file_records(sources: DataFrame) -> DataFrame:
    """Parse the records of the files returned by `resolve_source_files`."""
    rows = sources.select(
        *RUN_KEYS,
        "dataset",
        "lines_before",
        posexplode(lines("content")).alias("index", "line"),
    )
    return _parse_records(
        rows.withColumn("line_no", col("lines_before") + col("index") + 1)
    )


def build_source_manifest(sources: DataFrame, records: DataFrame) -> DataFrame:
    """Build a manifest of the eight expected datasets for every run with a file, plus any unknown files with records."""
    dataset_keys = [*RUN_KEYS, "dataset"]
    expected = (
        sources.select(*RUN_KEYS)
        .distinct()
        .withColumn("dataset", explode(lit(list(COLUMNS))))
    )
    files = sources.filter(col("piece") == 0).select(
        *dataset_keys, "file_name", "size_bytes", "readable"
    )
    files = files.withColumnsRenamed(
        {"file_name": "source_file", "size_bytes": "source_bytes"}
    )
    record_stats = records.groupBy(*dataset_keys).agg(
        count("*").alias("row_count"), F.max(size("cells")).alias("widest")
    )
    expected_column_count = lookup(
        col("dataset"), {name: len(columns) for name, columns in COLUMNS.items()}
    )
    status_rules = [
        (~col("readable"), "unreadable"),
        (expected_column_count.isNull(), "extra"),
        (col("source_bytes") > 0, "ok"),
    ]
    status = first_match(status_rules, default="placeholder")
    return (
        expected.join(record_stats, dataset_keys, "full")
        .join(files, dataset_keys, "left")
        .select(
            *dataset_keys,
            "source_file",
            status.alias("status"),
            zeroifnull("row_count").alias("row_count"),
            greatest(expected_column_count, "widest").alias("column_count"),
            zeroifnull("source_bytes").alias("source_bytes"),
        )
    )


def _with_dataset(rows: DataFrame) -> DataFrame:
    stem = remove_suffix("file_name", _FILE_EXTENSION)
    return rows.withColumn("dataset", when(stem == ALIAS, ALIASED).otherwise(stem))


def _parse_records(rows: DataFrame) -> DataFrame:
    return rows.filter(has_text("line")).select(
        *RUN_KEYS, "dataset", "line_no", split("line", "\t", -1).alias("cells")
    )
