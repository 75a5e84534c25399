"""The vendor's end-of-support calendars: one per engine family and version level, each with its own column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, struct, substring_index

from fleetvitals.functions.text import blank_to_null, lookup
from fleetvitals.functions.times import free_form_date
from fleetvitals.sources import delimited, trees
from fleetvitals.sources.configs import SUPPORT_DIR

# Calendar folder within the landing area, used for runs that do not specify one.
DEFAULT_FOLDER = "shared/support"

# Maps file name to (family, level, {unified column name: source column name}).
CALENDARS = {
    "support_calendar_minor_mysql_rds.csv": (
        "mysql",
        "minor",
        {
            "version_key": "engine_version",
            "standard_end": "end_of_standard_support_date",
        },
    ),
    "support_calendar_major_mysql_rds.csv": (
        "mysql",
        "major",
        {
            "version_key": "mysql_major_version",
            "standard_end": "rds_end_of_standard_support_date",
            "year1_start": "rds_extended_support_year1_pricing_start",
            "year3_start": "rds_extended_support_year3_pricing_start",
            "extended_end": "rds_end_of_extended_support_date",
        },
    ),
    "support_calendar_minor_aurora_mysql_rds.csv": (
        "aurora",
        "minor",
        {
            "version_key": "aurora_mysql_version",
            "compatible_mysql": "compatible_mysql",
            "standard_end": "end_of_standard_support_date",
        },
    ),
    "support_calendar_major_aurora_mysql_rds.csv": (
        "aurora",
        "major",
        {
            "version_key": "aurora_major_version",
            "standard_end": "aurora_end_of_standard_support_date",
            "year1_start": "extended_support_year1_pricing_start_date",
            "year3_start": "extended_support_year3_pricing_start_date",
            "extended_end": "end_of_extended_support_date",
        },
    ),
}
_DATE_COLUMNS = ("standard_end", "year1_start", "year3_start", "extended_end")
_FILE_COLUMNS = list(
    dict.fromkeys(
        name for _, _, column_map in CALENDARS.values() for name in column_map.values()
    )
)

RECORD_SCHEMA = "file_name string, row_no bigint, " + ", ".join(
    f"{name} string" for name in _FILE_COLUMNS
)


def read_calendar_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the calendar files in ``folder``, resolving columns by name. Missing files are skipped.

    A file that exists but is unreadable is an error, since every alert that depends on it would be silently suppressed.
    """
    files = trees.list_root(spark, folder).filter(
        ~col("is_folder") & col("path").isin(*CALENDARS)
    )
    return parse_calendar_records(trees.with_content(files, folder))


def parse_calendar_records(files: DataFrame) -> DataFrame:
    """Parse calendar files (``path``, ``content``) into records, resolving columns by name."""
    records = delimited.explode_records(
        delimited.split_files(files.withColumn("content", trees.required_content()))
    )
    source_columns = (
        get("cells", delimited.column_index([name])).alias(name)
        for name in _FILE_COLUMNS
    )
    return records.select(
        *get_folder_key_columns(files),
        substring_index("path", "/", -1).alias("file_name"),
        "row_no",
        *source_columns,
    )


def get_folder_key_columns(rows: DataFrame) -> list[str]:
    """Return the key column that identifies the calendar folder, or an empty list if the fleet shares one folder."""
    return [SUPPORT_DIR] if SUPPORT_DIR in rows.columns else []


def unify_calendars(records: DataFrame) -> DataFrame:
    """Normalize calendar records to one typed schema and deduplicate them.

    Keeps the first record per `get_folder_key_columns`, ``family``, ``level`` and ``version_key``.
    """
    file_name = col("file_name")

    def get_source_column(column: str) -> Column:
        return lookup(
            file_name,
            {
                file: col(column_map[column])
                for file, (_, _, column_map) in CALENDARS.items()
                if column in column_map
            },
        )

    keyed_df = records.select(
        *get_folder_key_columns(records),
        lookup(
            file_name, {file: family for file, (family, _, _) in CALENDARS.items()}
        ).alias("family"),
        lookup(
            file_name, {file: level for file, (_, level, _) in CALENDARS.items()}
        ).alias("level"),
        blank_to_null(get_source_column("version_key")).alias("version_key"),
        struct(
            "row_no",
            *(
                get_source_column(column).alias(column)
                for column in ("compatible_mysql", *_DATE_COLUMNS)
            ),
        ).alias("entry"),
    ).filter(col("version_key").isNotNull())
    deduplicated_df = keyed_df.groupBy(
        *get_folder_key_columns(records), "family", "level", "version_key"
    ).agg(F.min("entry").alias("entry"))
    date_columns = {
        column: free_form_date(f"entry.{column}") for column in _DATE_COLUMNS
    }
    return deduplicated_df.withColumns(
        {"compatible_mysql": blank_to_null("entry.compatible_mysql"), **date_columns}
    ).drop("entry")
