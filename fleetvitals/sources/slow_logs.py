"""MySQL's slow query log as the server writes it, parsed by built-in expressions.

An entry is some comment lines, perhaps a 'use' line, a 'SET timestamp' line, and the statement with a final semicolon::

    # Time: 2025-09-01T13:05:00.250000Z
    # User@Host: app[app] @  [10.0.0.7]  Id:    42
    # Query_time: 2.5  Lock_time: 0.001 Rows_sent: 1  Rows_examined: 90000
    SET timestamp=1756731900;
    SELECT 1;
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    every,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    ltrim,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    shiftright,
    transform,
    trim,
    when,
    xxhash64,
)

from fleetvitals.catalog import RUN_KEYS
from fleetvitals.functions import times
from fleetvitals.functions.numbers import number
from fleetvitals.functions.text import blank_to_null, first_match, has_text
from fleetvitals.runtime import with_columns_evaluated_once, join_lookup

# The log's name for each measure, and its type.
MEASURES = {
    "query_time_s": ("Query_time", "double"),
    "lock_time_s": ("Lock_time", "double"),
    "rows_sent": ("Rows_sent", "bigint"),
    "rows_examined": ("Rows_examined", "bigint"),
}

_FILE_KEY = [*RUN_KEYS, "path"]
_REST_OF_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?+|\n|\z)"
_ENTRY_START_PATTERN = "# (?:Time|User@Host):"
# From the first line of an entry, or of a stray beginning, up to the first line of the next.
_ENTRY_PATTERN = (
    rf"(?=[^\r\n])(?:# Time:{_REST_OF_LINE_PATTERN}(?=# User@Host:))?+{_REST_OF_LINE_PATTERN}"
    rf"(?:(?!{_ENTRY_START_PATTERN}|\z){_REST_OF_LINE_PATTERN})*+"
)
# What a server prints whenever it opens the log.
_BANNER_PATTERN = (
    rf"[^\r\n]*+(?<=started with:)[\r\n]++(?:(?i:tcp port):{_REST_OF_LINE_PATTERN})?+"
    r"(?:Time\s++Id\s++Command\s++Argument)?+\s*+"
)
_TRAILING_BANNERS_PATTERN = rf"(?<![^\r\n])(?:{_BANNER_PATTERN})++\z"
_COMMENTS_PATTERN = rf"\A(?:#{_REST_OF_LINE_PATTERN})*+"
_PREAMBLE_PATTERN = rf"{_COMMENTS_PATTERN}(?:(?i:use) {_REST_OF_LINE_PATTERN})*+SET (?:\w++=\d++,)*+timestamp=-?[\d.]++;(?=[\r\n])"
_CLIENT_PATTERN = r"(?<![^\r\n])# User@Host:([^\[\r\n]*+)\[([^\]\r\n]*+)\] *+@([^\[\r\n]*+)\[([^\]\r\n]*+)\]"
_ISO_TIME_PATTERN = rf"^\d{{4}}-\d\d-\d\d[T ]{times.TIME_PATTERN}(?:\.\d++)?"
# As servers before 5.7 write it.
_SHORT_TIME_PATTERN = r"^(\d\d)(\d\d)(\d\d) ++(\d\d?:\d\d:\d\d)\z"


def parse_entries(pieces: DataFrame) -> DataFrame:
    """One row per entry of files, or of pieces that start at an entry, with its ``position`` there from 0.

    Banners are skipped, and a time without an offset is UTC. An entry that is 'cut_off' before its final semicolon or
    has 'no_time' that can be read has that ``reason`` and its ``text``. A piece without entries has one row without a
    position, so that its file is accounted for.
    """
    entry = col("entry")

    def without_banners(text: Column) -> Column:
        return when(
            text.contains("started with:"),
            regexp_replace(text, _TRAILING_BANNERS_PATTERN, ""),
        ).otherwise(text)

    found = regexp_extract_all(ltrim("content", lit("\ufeff")), lit(_ENTRY_PATTERN), 0)
    entries = F.filter(transform(found, without_banners), lambda text: has_text(text))
    carried = [*_FILE_KEY, "piece", "modified_at", "readable"]
    rows = pieces.select(*carried, posexplode_outer(entries).alias("position", "entry"))
    rows = with_columns_evaluated_once(
        rows,
        comments=regexp_extract(entry, _COMMENTS_PATTERN, 0),
        time=trim(regexp_extract(entry, r"\A# Time:([^\r\n]*+)", 1)),
        body=rtrim(
            regexp_extract(entry, rf"(?s){_PREAMBLE_PATTERN}(.*+)", 1), lit(" \t\r\n")
        ),
    )
    # A user may be called anything, so that line is not searched for measures.
    figures = regexp_replace(
        "comments", rf"{_ENTRY_START_PATTERN}{_REST_OF_LINE_PATTERN}", ""
    )
    rows = with_columns_evaluated_once(
        rows, ts=_parse_timestamp(col("time")), figures=figures
    )
    user, login, host, address = (
        blank_to_null(regexp_extract("comments", _CLIENT_PATTERN, part))
        for part in (1, 2, 3, 4)
    )
    faults = [
        (~col("body").endswith(";"), "cut_off"),
        (entry.isNotNull() & isnull("ts"), "no_time"),
    ]
    return rows.withColumn("reason", first_match(faults)).select(
        *carried,
        "position",
        "ts",
        blank_to_null(left("body", length("body") - 1)).alias("statement"),
        coalesce(user, login).alias("db_user"),
        coalesce(address, host).alias("src_ip"),
        *(
            number(regexp_extract("figures", rf"\b{name}: *+(\S++)", 1), kind).alias(
                column
            )
            for column, (name, kind) in MEASURES.items()
        ),
        "reason",
        when(isnotnull("reason"), entry).alias("text"),
    )


def count_entries_per_chunk(parsed: DataFrame) -> DataFrame:
    """For each piece of `parse_entries`: its ``entries``, those ``quarantined``, and the ``entries_before`` it."""
    counts = parsed.groupBy(*_FILE_KEY, "piece", "readable").agg(
        count("position").alias("entries"), count("reason").alias("quarantined")
    )
    so_far = F.sum("entries").over(Window.partitionBy(*_FILE_KEY).orderBy("piece"))
    return counts.withColumn("entries_before", so_far - col("entries"))


def assign_entry_ids(parsed: DataFrame, counts: DataFrame) -> DataFrame:
    """The entries with their ``entry_no`` from 1 in the file, an ``execution_id`` and the file's time ``received_at``.

    Ids count up from a hash of the file, so equal entries get different ones, and reading it again gives the same.
    """
    piece = [*_FILE_KEY, "piece"]
    entries = join_lookup(
        parsed.dropna(subset="position"), counts.select(*piece, "entries_before"), piece
    )
    entry_no = col("entries_before") + col("position") + 1
    identity = {
        "entry_no": entry_no,
        "execution_id": shiftright(xxhash64(*_FILE_KEY), 1) + entry_no,
    }
    return entries.withColumns(identity).withColumnRenamed("modified_at", "received_at")


def build_log_manifest(counts: DataFrame) -> DataFrame:
    """One row per file of `piece_counts`, with a ``status``: unreadable, no_entries or ok."""
    totals = (F.sum(column).alias(column) for column in ("entries", "quarantined"))
    status = first_match(
        [(~every("readable"), "unreadable"), (F.sum("entries") == 0, "no_entries")],
        "ok",
    )
    return counts.groupBy(*_FILE_KEY).agg(status.alias("status"), *totals)


def _parse_timestamp(text: Column) -> Column:
    spellings = [
        (text.rlike(rf"{_ISO_TIME_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"), text),
        (text.rlike(rf"{_ISO_TIME_PATTERN}\z"), concat(text, lit("Z"))),
        (
            text.rlike(_SHORT_TIME_PATTERN),
            regexp_replace(text, _SHORT_TIME_PATTERN, "20$1-$2-$3T$4Z"),
        ),
    ]
    return first_match(spellings).try_cast("timestamp")
