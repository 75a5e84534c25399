"""Schemas of the seven summaries exported from the slow query log."""

from __future__ import annotations

from typing import NamedTuple


class ListingSpec(NamedTuple):
    title: str
    subject: str
    measure: str
    columns: tuple[str, ...]
    limit: int | None = None


_QUERY_TIME_COLUMNS = (
    "calls",
    "total_query_time_s",
    "avg_query_time_s",
    "worst_query_time_s",
)

LISTINGS = {
    "top_sql_total_time": ListingSpec(
        "Statements by total time",
        "statement",
        "total_query_time_s",
        _QUERY_TIME_COLUMNS,
    ),
    "top_sql_calls": ListingSpec(
        "Statements by calls",
        "statement",
        "calls",
        (
            "calls",
            "total_time_s",
            "avg_time_s",
            "p95_time_s",
            "worst_time_s",
            "avg_rows_examined",
        ),
    ),
    "top_sql_lock_total": ListingSpec(
        "Statements by lock time",
        "statement",
        "total_lock_time_s",
        ("calls", "total_lock_time_s", "avg_lock_time_s", "worst_lock_time_s"),
    ),
    "top_sql_worst_single": ListingSpec(
        "Statements by worst execution",
        "statement",
        "worst_query_time_s",
        ("worst_query_time_s", "calls", "total_query_time_s"),
    ),
    "top_sql_rows_examined": ListingSpec(
        "Statements by rows examined",
        "statement",
        "total_rows_examined",
        (
            "calls",
            "total_rows_examined",
            "worst_rows_examined",
            "avg_rows_examined",
            "total_query_time_s",
        ),
    ),
    "top_users_total_time": ListingSpec(
        "Users by total time", "db_user", "total_query_time_s", _QUERY_TIME_COLUMNS, 5
    ),
    "top_srcip_total_time": ListingSpec(
        "Clients by total time", "src_ip", "total_query_time_s", _QUERY_TIME_COLUMNS, 5
    ),
}

# Maps each summary dimension to the header names that exports use for it, with the preferred name first.
DIMENSION_ALIASES = {
    "statement": ("statement", "stmt", "hc_stmt", "hc_stmt_txt"),
    "db_user": ("db_user", "user", "hc_user"),
    "src_ip": ("src_ip", "srcip", "hc_srcip", "client_ip", "src_ip_addr"),
}

MEASURE_TYPES = {
    "calls": "bigint",
    "total_query_time_s": "double",
    "avg_query_time_s": "double",
    "worst_query_time_s": "double",
    "total_time_s": "double",
    "avg_time_s": "double",
    "p95_time_s": "double",
    "worst_time_s": "double",
    "total_lock_time_s": "double",
    "avg_lock_time_s": "double",
    "worst_lock_time_s": "double",
    "total_rows_examined": "bigint",
    "avg_rows_examined": "double",
    "worst_rows_examined": "bigint",
}

# Extra numeric columns that appear in some exports but are not shown in any listing.
EXTRA_MEASURES = ("rows_sent", "rows_examined", "query_time_s", "lock_time_s")
