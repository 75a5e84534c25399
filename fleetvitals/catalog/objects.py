"""The eight tab-separated snapshots of a server's databases, tables and indexes."""

from __future__ import annotations

from typing import NamedTuple

FACTS_DATASET = "instance_facts"

# The files have no header: these are the cells of each dataset, by position.
COLUMNS = {
    FACTS_DATASET: (
        "collected_at",
        "hostname",
        "server_uuid",
        "server_id",
        "version",
        "version_comment",
        "read_only",
        "super_read_only",
        "max_connections",
        "innodb_buffer_pool_size_bytes",
        "innodb_log_file_size_bytes",
        "innodb_flush_log_at_trx_commit",
        "sync_binlog",
    ),
    "db_sizes": ("db", "size_mb", "size_gb"),
    "top_tables": (
        "db",
        "table_name",
        "engine",
        "table_rows",
        "total_mb",
        "data_mb",
        "index_mb",
    ),
    "top_indexes": ("db", "table_name", "index_name", "pages", "approx_index_mb"),
    "table_fragmentation": (
        "db",
        "table_name",
        "engine",
        "data_free_mb",
        "total_mb",
        "free_pct",
    ),
    "unused_indexes": ("db", "table_name", "index_name", "approx_index_mb"),
    "table_scans": ("db", "table_name", "rows_full_scanned", "latency"),
    "top_indexes_by_tables": ("db", "table_name", "index_count", "index_names"),
}
NAME_COLUMNS = ("db", "table_name", "index_name")
_COUNT_COLUMNS = ("table_rows", "pages", "rows_full_scanned", "index_count")

# A second file name for one dataset, which counts only where the proper one is absent.
ALIAS = "top_indexes_tables"
ALIASED = "top_indexes_by_tables"


class ListingSpec(NamedTuple):
    title: str
    measure: str
    limit: int


DEFAULT_TOP_N = 10
LISTINGS = {
    "db_sizes": ListingSpec("Databases by size", "size_mb", 50),
    "top_tables": ListingSpec("Largest tables", "total_mb", DEFAULT_TOP_N),
    "top_indexes": ListingSpec("Largest indexes", "approx_index_mb", DEFAULT_TOP_N),
    "unused_indexes": ListingSpec("Possibly unused indexes", "approx_index_mb", 50),
    "table_fragmentation": ListingSpec("Fragmented tables", "free_pct", 50),
    "table_scans": ListingSpec("Tables read by full scans", "rows_full_scanned", 50),
    "top_indexes_by_tables": ListingSpec("Tables with many indexes", "index_count", 50),
}


def get_column_type(column: str) -> str:
    """The type that a column has in the listings."""
    if column in _COUNT_COLUMNS:
        return "bigint"
    return "double" if column.endswith(("_mb", "_gb", "_pct")) else "string"
