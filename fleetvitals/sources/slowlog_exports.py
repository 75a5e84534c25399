"""Parse slow-log summaries exported from a log console: CSV or TSV with arbitrary file names and aliased columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    exists,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from fleetvitals.catalog import RUN_KEYS
from fleetvitals.catalog.slowlog import (
    EXTRA_MEASURES,
    LISTINGS,
    MEASURE_TYPES,
    DIMENSION_ALIASES,
)
from fleetvitals.functions.numbers import spaced_number
from fleetvitals.functions.text import (
    blank_to_null,
    first_match,
    lookup,
    trim_whitespace,
    remove_suffix,
)
from fleetvitals.runtime import with_columns_evaluated_once, join_lookup, materialize
from fleetvitals.sources import delimited

FILE_KEY = [*RUN_KEYS, "source_file"]

# Maps alternative file names to canonical dataset names.
_FILE_ALIASES = {
    "top_sql_lock": "top_sql_lock_total",
    "top_sql_lock_total_time": "top_sql_lock_total",
    "top_sql_worst": "top_sql_worst_single",
    "top_ips_total_time": "top_srcip_total_time",
    "top_hosts_total_time": "top_srcip_total_time",
}

# Each signature is (dataset, dimension aliases, measures); the header must have at least one alias and all measures.
# The first match wins. Ingestion falls back to these when the file name does not identify the dataset.
_HEADER_SIGNATURES = (
    ("top_sql_calls", ("stmt", "statement"), ("calls", "total_time_s")),
    ("top_sql_total_time", ("stmt", "statement"), ("calls", "total_query_time_s")),
    ("top_sql_lock_total", ("stmt", "statement"), ("calls", "total_lock_time_s")),
    ("top_sql_worst_single", ("stmt", "statement"), ("calls", "worst_query_time_s")),
    ("top_sql_rows_examined", ("stmt", "statement"), ("calls", "total_rows_examined")),
    ("top_users_total_time", ("user", "hc_user"), ("total_query_time_s",)),
    ("top_srcip_total_time", ("srcip", "hc_srcip"), ("total_query_time_s",)),
)
# Content-only detection accepts more dimension aliases and requires more measures.
_CONTENT_SIGNATURES = (
    (
        "top_sql_calls",
        DIMENSION_ALIASES["statement"],
        ("calls", "total_time_s", "avg_time_s", "p95_time_s", "worst_time_s"),
    ),
    (
        "top_sql_total_time",
        DIMENSION_ALIASES["statement"],
        ("calls", "total_query_time_s", "worst_query_time_s"),
    ),
    (
        "top_sql_lock_total",
        DIMENSION_ALIASES["statement"],
        ("calls", "total_lock_time_s"),
    ),
    (
        "top_sql_worst_single",
        DIMENSION_ALIASES["statement"],
        ("calls", "worst_query_time_s"),
    ),
    (
        "top_sql_rows_examined",
        DIMENSION_ALIASES["statement"],
        ("calls", "total_rows_examined"),
    ),
    (
        "top_users_total_time",
        DIMENSION_ALIASES["db_user"],
        ("calls", "total_query_time_s"),
    ),
    (
        "top_srcip_total_time",
        DIMENSION_ALIASES["src_ip"],
        ("calls", "total_query_time_s"),
    ),
)


def parse_export_headers(files_df: DataFrame) -> DataFrame:
    """Return one row per file or chunk, with a cleaned ``header`` and the file's ``row_count`` of usable records.

    Blank names, duplicate names and console metadata columns (prefixed with '@') are set to null in the header.
    """
    split_df = delimited.split_files(
        files_df.withColumnRenamed("file_name", "source_file"), detect_tabs=True
    )
    split_df = with_columns_evaluated_once(
        split_df, names=transform("header", lambda name: trim_whitespace(name))
    ).drop("header")

    def nullify_invalid_name(name: Column, index: Column) -> Column:
        return when(
            (name != "")
            & ~name.startswith("@")
            & (array_position("names", name) == index + 1),
            name,
        )

    exports = with_columns_evaluated_once(
        split_df, header=transform("names", nullify_invalid_name)
    ).drop("names")
    is_usable = ~col("cut_off") & exists("header", lambda name: name.isNotNull())
    return with_columns_evaluated_once(
        exports,
        row_count=when(is_usable, col("record_count")).otherwise(0).cast("bigint"),
    )


def explode_export_cells(exports: DataFrame) -> DataFrame:
    """Explode `parse_export_headers` output into one row per record and named column."""
    records_df = delimited.explode_records(exports.filter(col("row_count") > 0))
    cells_df = records_df.select(
        *FILE_KEY, "row_no", inline(arrays_zip("header", "cells"))
    )
    named_cells_df = cells_df.filter(col("header").isNotNull())
    return named_cells_df.select(
        *FILE_KEY,
        "row_no",
        col("header").alias("column_name"),
        blank_to_null("cells").alias("value"),
    )


def recognize(exports: DataFrame) -> DataFrame:
    """Detect each file's ``dataset`` by file name, falling back to the header, and add ``matched_by`` and ``status``."""
    stem = lower(trim_whitespace(remove_suffix("source_file", ".csv")))
    by_name = lookup(stem, {**{name: name for name in LISTINGS}, **_FILE_ALIASES})
    return _detect_dataset(
        exports, name=by_name, header=_match_signature(_HEADER_SIGNATURES)
    )


def recognize_by_content(exports: DataFrame) -> DataFrame:
    """Like `recognize`, but use a 'dataset' column with a single distinct value, falling back to the header."""
    index = delimited.column_index(["dataset"])
    declared_datasets = transform(
        "records",
        lambda record: trim_whitespace(get(delimited.parse_cells(record), index)),
    )
    declared_datasets = when(
        index.isNotNull(), array_except(declared_datasets, array(lit(""), lit(None)))
    )
    by_column = when(size("stated") == 1, get("stated", 0))
    files_df = with_columns_evaluated_once(exports, stated=declared_datasets)
    if delimited.has_pieces(files_df):
        min_max = array_compact(
            array(F.min(array_min("stated")), F.max(array_max("stated")))
        )
        file_datasets_df = materialize(
            files_df.groupBy("path").agg(array_distinct(min_max).alias("stated"))
        )
        files_df = join_lookup(files_df.drop("stated"), file_datasets_df, ["path"])
    return _detect_dataset(
        files_df, column=by_column, header=_match_signature(_CONTENT_SIGNATURES)
    ).drop("stated")


def extract_raw_summaries(recognized_df: DataFrame) -> DataFrame:
    """Extract the records of all files accepted by `recognize`, with canonical column names and uncast string values.

    Unmapped columns are collected in ``further``, each with its ``column_name``, its string ``value`` and, for
    `EXTRA_MEASURES`, its ``numeric_value``.
    """
    column_aliases = {
        **DIMENSION_ALIASES,
        **{measure: (measure,) for measure in MEASURE_TYPES},
    }
    index = struct(
        *(
            delimited.column_index(names).alias(column)
            for column, names in column_aliases.items()
        )
    )
    indexed_df = with_columns_evaluated_once(
        recognized_df.filter(col("status") == "ok"), index=index
    )
    named_positions = array_compact(
        transform("header", lambda name, position: when(name.isNotNull(), position))
    )
    records_df = delimited.explode_records(
        with_columns_evaluated_once(
            indexed_df, others=array_except(named_positions, array("index.*"))
        )
    )

    def build_extra_cell(position: Column) -> Column:
        name = get("header", position)
        value = blank_to_null(get("cells", position))
        numeric_value = when(name.isin(*EXTRA_MEASURES), spaced_number(value))
        return struct(
            name.alias("column_name"),
            value.alias("value"),
            numeric_value.alias("numeric_value"),
        )

    raw_cols = (
        get("cells", col(f"index.{column}")).alias(column) for column in column_aliases
    )
    return records_df.select(
        *FILE_KEY,
        "row_no",
        "dataset",
        *raw_cols,
        transform("others", build_extra_cell).alias("further"),
    )


def _match_signature(
    signatures: Sequence[tuple[str, Sequence[str], Sequence[str]]],
) -> Column:
    return first_match(
        (
            delimited.has_column(*dimension_aliases)
            & (size(array_except(lit(list(measures)), "header")) == 0),
            dataset,
        )
        for dataset, dimension_aliases, measures in signatures
    )


def _detect_dataset(exports: DataFrame, **methods: Column) -> DataFrame:
    """Assign each non-empty file the dataset from the first detection method that returns one."""
    has_rows = col("row_count") > 0
    candidates = {
        f"by_{method}": when(has_rows, candidate)
        for method, candidate in methods.items()
    }
    dataset = coalesce(*candidates)
    result_cols = {
        "dataset": dataset,
        "matched_by": first_match(zip(map(isnotnull, candidates), methods)),
        "status": first_match(
            [(~has_rows, "empty_or_unreadable"), (dataset.isNull(), "unrecognized")],
            default="ok",
        ),
    }
    return (
        with_columns_evaluated_once(exports, **candidates)
        .withColumns(result_cols)
        .drop(*candidates)
    )
