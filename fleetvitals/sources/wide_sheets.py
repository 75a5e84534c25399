"""Parse manually created wide-format metric sheets, with a timestamp column and one column per metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    get,
    struct,
    when,
    zeroifnull,
)

from fleetvitals.catalog import DEFAULT_TZ_OFFSET_HOURS, RUN_KEYS, metrics
from fleetvitals.functions import times
from fleetvitals.functions.numbers import number
from fleetvitals.functions.text import first_match, trim_whitespace
from fleetvitals.runtime import with_columns_evaluated_once
from fleetvitals.sources import delimited

_TIME_COLUMNS = ("ts", "timestamp")
_TIMESTAMP_PATTERN = rf"^{times.YEAR_PATTERN}-\d\d-\d\d[ T]{times.TIME_PATTERN}(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"

# Accepted header names for metrics that have more than one, in order of preference.
_METRIC_ALIASES = {
    metrics.CPU: (
        "CPUUtilization",
        "CPUUtilization_(Average)",
        "CPUUtilization_(_Average_)",
    ),
    metrics.FREE_STORAGE: (
        "FreeStorageSpace_Minimum",
        "FreeStorageSpace_(Minimum)",
        "FreeStorageSpace_(_Minimum_)",
        "FreeStorageSpace",
    ),
}


def parse_wide_sheet_headers(files: DataFrame) -> DataFrame:
    """Return one row per sheet or chunk, with its ``status`` (ok or no_time_column) and its header's ``metrics``."""
    indexes = (
        delimited.column_index(_METRIC_ALIASES.get(name, [name])).alias(name)
        for name in metrics.WIDE_COLUMNS
    )
    sheets = with_columns_evaluated_once(
        delimited.split_files(files),
        index=struct(delimited.column_index(_TIME_COLUMNS).alias("ts"), *indexes),
    )
    has_metric = {
        name: col(f"index.{name}").isNotNull() for name in metrics.WIDE_COLUMNS
    }
    has_metric[metrics.TOTAL_IOPS] |= (
        has_metric[metrics.READ_IOPS] & has_metric[metrics.WRITE_IOPS]
    )
    return sheets.withColumns(
        {
            "status": when(col("index.ts").isNull(), "no_time_column").otherwise("ok"),
            "datapoints": col("record_count"),
            "metrics": array_compact(
                array(
                    *(when(is_present, name) for name, is_present in has_metric.items())
                )
            ),
        }
    )


def parse_wide_rows(sheets: DataFrame) -> DataFrame:
    """Return one row per record with a valid timestamp.

    Total IOPS is derived when the sheet has read and write IOPS columns but no total.
    """
    records = delimited.explode_records(sheets.filter(col("status") == "ok"))
    raw_values = {
        column: trim_whitespace(get("cells", col(f"index.{name}")))
        for name, column in metrics.WIDE_COLUMNS.items()
    }
    records = with_columns_evaluated_once(
        records, time=trim_whitespace(get("cells", col("index.ts"))), **raw_values
    )
    parsed = records.withColumns(
        {
            "ts": _parse_timestamp(col("time")),
            **{column: number(col(column)) for column in raw_values},
        }
    )
    total_iops = first_match(
        [
            (col(f"index.{metrics.TOTAL_IOPS}").isNotNull(), col("total_iops")),
            (
                array_contains("metrics", metrics.TOTAL_IOPS),
                zeroifnull("read_iops") + zeroifnull("write_iops"),
            ),
        ]
    )
    valid_rows = parsed.filter(col("ts").isNotNull())
    return valid_rows.select(
        *RUN_KEYS,
        "row_no",
        "ts",
        *metrics.SOURCE_METRIC_COLUMNS.values(),
        total_iops.alias("total_iops"),
    )


def _parse_timestamp(text: Column) -> Column:
    sign = text.substr(20, 1)
    seconds = (
        text.substr(21, 2).try_cast("int") * times.SECONDS_PER_HOUR
        + text.substr(24, 2).try_cast("int") * 60
    )
    offset = first_match(
        [(sign == "Z", 0), (sign == "+", seconds), (sign == "-", -seconds)],
        default=DEFAULT_TZ_OFFSET_HOURS * times.SECONDS_PER_HOUR,
    )
    return when(
        text.rlike(_TIMESTAMP_PATTERN), times.parse_local_timestamp(text, offset)
    )
