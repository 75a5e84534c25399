"""String helpers that handle all Unicode whitespace, not just the space character."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    rlike,
    split,
    trim,
    when,
)

# Every character with the Unicode property White_Space.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Match only whitespace that needs replacing. Most strings then have no match, which is several times faster.
_IRREGULAR_WHITESPACE_PATTERN = r"(?U)\s(?:\s++|(?<! ))"


def trim_whitespace(text: Column | str) -> Column:
    return btrim(text, lit(WHITESPACE_CHARS))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text and return null if the result is empty."""
    return empty_to_null(trim_whitespace(text))


def has_text(text: Column | str) -> Column:
    return rlike(text, lit(r"(?U)\S"))


def collapsed(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def normalize_newlines(text: Column | str) -> Column:
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def lines(text: Column | str, limit: int = -1) -> Column:
    """Split on LF, CRLF and CR. With a ``limit``, the last element holds the remaining text."""
    return split(normalize_newlines(text), "\n", limit)


def remove_suffix(text: Column | str, suffix: str) -> Column:
    """Remove ``suffix``, assuming that the text ends with it."""
    return left(text, length(text) - len(suffix))


def truncate_with_ellipsis(text: Column, max_chars: int) -> Column:
    """Truncate to ``max_chars`` characters, appending an ellipsis if the text was longer."""
    return when(
        length(text) > max_chars, concat(text.substr(1, max_chars), lit(" …"))
    ).otherwise(text)


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching ``(condition, value)`` pair."""
    first, *rest = cases
    case_expr = when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def lookup(key: Column, mapping: Mapping[str, Any]) -> Column:
    """Return the literal or column that ``key`` maps to, or null if there is no match."""
    return first_match((key == name, value) for name, value in mapping.items())
