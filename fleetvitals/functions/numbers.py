"""Strict number parsing. Spark's casts also accept '1d', 'NaN' and 'Infinity', which are not valid measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    nanvl,
    regexp_replace,
    replace,
    substring_index,
    when,
)

_NON_DECIMAL_PATTERN = r"(?s)^(?![+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z).*"
_PLAIN_DECIMAL_PATTERN = r"^[+-]?\d++(?:\.\d*+)?\z"
# Matches leading and trailing whitespace, plus spaces and non-breaking spaces anywhere.
_PADDING_PATTERN = r"(?U)^\s++|(?<!\s)\s++\z|[ \xa0]"


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def number(text: Column, data_type: str = "double") -> Column:
    """Parse a finite decimal number, or return null. Integer types truncate the fraction and are null on overflow."""
    parsed = regexp_replace(text, _NON_DECIMAL_PATTERN, "NaN").cast("double")
    # Infinity times zero is also NaN. Avoiding a conditional means the text is cleaned and parsed only once.
    value = nanvl(parsed + parsed * 0, lit(None))
    if data_type == "double":
        return value
    # Counts above 2^53 would lose precision if cast through a double.
    integer_part = substring_index(text, ".", 1).try_cast(data_type)
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), integer_part).otherwise(
        value.try_cast(data_type)
    )


def spaced_number(
    text: Column | str, data_type: str = "double", decimal_comma: bool = False
) -> Column:
    """Parse a number that may contain spaces ('1 200') and, with ``decimal_comma``, a decimal comma ('0,5')."""
    text = regexp_replace(text, _PADDING_PATTERN, "")
    return number(
        replace(text, lit(","), lit(".")) if decimal_comma else text, data_type
    )


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so that floating-point error cannot push the value across a threshold."""
    return F.round(value, 9)


def whole_text(value: Column) -> Column:
    """Format the integer part as a string, never in scientific notation."""
    value = value.cast("double")
    return when(F.abs(value) < 1e18, value.try_cast("bigint").cast("string")).when(
        value.isNotNull(), format_string("%.0f", value)
    )


def zero_if_tiny(value: Column) -> Column:
    """Replace near-zero values left by floating-point cancellation with zero."""
    return when(F.abs(value) < 1e-9, 0.0).otherwise(value)
