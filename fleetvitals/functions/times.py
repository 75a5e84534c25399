"""Date and time helpers that use epoch arithmetic, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
)

from fleetvitals.functions.text import collapsed, first_match

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

YEAR_PATTERN = r"(?!0000)\d{4}"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_ISO_DATE_PATTERN = rf"^{YEAR_PATTERN}-\d\d-\d\d"
_COMPACT_DATE_PATTERN = rf"^({YEAR_PATTERN})(\d\d)(\d\d)\z"
_MONTH_NAME_DATE_PATTERN = (
    rf"^(\d\d?)([- ])([A-Za-z]{{3}})[A-Za-z]{{0,6}}\2({YEAR_PATTERN})\z"
)


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``ts``, counted from the epoch."""
    return floor(unix_seconds(ts) / bucket_seconds)


def utc_day(ts: Column | str) -> Column:
    return date_from_unix_date(time_bucket(ts, SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return pmod(time_bucket(ts, SECONDS_PER_HOUR), lit(24))


def format_utc(ts: Column | str) -> Column:
    """Format a timestamp in UTC with minute precision, e.g. '2025-09-01 13:05'."""
    time_part = format_string(
        " %02d:%02d", utc_hour(ts), pmod(time_bucket(ts, 60), lit(60))
    )
    return concat(utc_day(ts).cast("string"), time_part)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def parse_local_timestamp(text: Column, offset_seconds: Column) -> Column:
    """Parse a leading local time like '2025/09/01 13:05:00' at the given UTC offset; null if the date is invalid."""
    day = replace(text.substr(1, 10), lit("/"), lit("-")).try_cast("date")
    hour, minute, second = (
        text.substr(start, 2).try_cast("bigint") for start in (12, 15, 18)
    )
    local_seconds = (
        unix_date(day).cast("bigint") * SECONDS_PER_DAY
        + hour * SECONDS_PER_HOUR
        + minute * 60
        + second
    )
    return timestamp_seconds(local_seconds - offset_seconds)


def free_form_date(text: Column | str) -> Column:
    """Parse '2026-09-05…', '20260905', '5-Sep-2026' or '5 September, 2026'. Month-first dates return null."""
    text = collapsed(translate(text, ",", " "))
    day, month, year = (
        regexp_extract(text, _MONTH_NAME_DATE_PATTERN, group) for group in (1, 3, 4)
    )
    month_number = array_position(lit(_MONTHS), lower(month)).cast("string")
    iso_date = first_match(
        [
            (text.rlike(_ISO_DATE_PATTERN), text.substr(1, 10)),
            (
                text.rlike(_COMPACT_DATE_PATTERN),
                regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
            ),
            (
                text.rlike(_MONTH_NAME_DATE_PATTERN),
                concat_ws("-", year, month_number, day),
            ),
        ]
    )
    return iso_date.try_cast("date")
