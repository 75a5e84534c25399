"""Inventory sheets: manually maintained CSV files with section, field and value columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, get, lit, size

from fleetvitals.catalog import RUN_KEYS
from fleetvitals.functions.text import empty_to_null, first_match
from fleetvitals.sources import delimited

# Maps the required header names (section, field, value) to output column names.
_COLUMNS = {"secao": "secao", "campo": "campo", "primary": "primary_value"}


def open_sheets(files: DataFrame) -> DataFrame:
    """Return one row per sheet or chunk, with the sheet's ``status``: unreadable, empty, missing_columns or ok."""
    status = first_match(
        [
            (col("cut_off"), "unreadable"),
            (col("record_count") == 0, "empty"),
            (size(array_except(lit(list(_COLUMNS)), "header")) > 0, "missing_columns"),
        ],
        default="ok",
    )
    return delimited.split_files(files).withColumn("status", status)


def sheet_rows(sheets: DataFrame) -> DataFrame:
    """Return the raw records of the valid sheets, in file order."""
    records = delimited.explode_records(sheets.filter(col("status") == "ok"))
    output_columns = (
        empty_to_null(get("cells", delimited.last_column_index(header_name))).alias(
            column
        )
        for header_name, column in _COLUMNS.items()
    )
    return records.select(*RUN_KEYS, "row_no", *output_columns)
