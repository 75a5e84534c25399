from __future__ import annotations

import sys
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from fleetvitals.functions import numbers, text, times


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input string to its expected value."""

    def assert_cases(expression, cases: dict) -> None:
        df = spark.createDataFrame([(case,) for case in cases], "text string")
        assert dict(df.select("text", expression(col("text"))).collect()) == cases

    return assert_cases


def test_whitespace_chars_match_unicode():
    separators = "\x1c\x1d\x1e\x1f"
    expected = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    } - set(separators)
    assert set(text.WHITESPACE_CHARS) == expected


def test_trims_and_collapses_whitespace(check):
    check(
        text.blank_to_null,
        {
            text.WHITESPACE_CHARS: None,
            None: None,
            "\xa0a \t b\r\n": "a \t b",
            "\u200b": "\u200b",
        },
    )
    check(text.collapsed, {f" a{text.WHITESPACE_CHARS}b\n": "a b", "": ""})
    check(
        text.has_text, {text.WHITESPACE_CHARS: False, "": False, None: None, " x": True}
    )


def test_splits_lines_on_crlf_cr_and_lf(check):
    check(
        text.lines,
        {"a\r\nb\rc\n\rd\n": ["a", "b", "c", "", "d", ""], "a b\x0cc": ["a b\x0cc"]},
    )


def test_number_parses_only_finite_decimals(check):
    invalid = [
        "1d",
        "2f",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "1,5",
        " 1",
        "1\n",
        "",
        ".",
        "e5",
        "١",
        None,
    ]
    check(
        numbers.number,
        {"-1.5E3": -1500.0, ".5": 0.5, "+7.": 7.0, **dict.fromkeys(invalid)},
    )


def test_integer_parsing_truncates_fraction_and_preserves_precision(check):
    precision_cases = {
        "9007199254740993": 9007199254740993,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": None,
    }
    check(
        lambda column: numbers.number(column, "bigint"),
        {**precision_cases, "-2.9": -2, "-.5": 0, "1.2E+03": 1200, "1e19": None},
    )
    check(
        lambda column: numbers.number(column, "int"),
        {"2147483647.9": 2147483647, "2147483648": None, "3e9": None},
    )


def test_decimal_comma_is_opt_in(check):
    check(
        numbers.spaced_number, {"\t1 200\xa0000 ": 1200000.0, "1,5": None, "1\t2": None}
    )
    check(
        lambda column: numbers.spaced_number(column, decimal_comma=True),
        {"0,5": 0.5, "1.000,5": None, "16 GiB": None},
    )


def test_formats_integers_without_fraction_or_exponent(check):
    check(
        numbers.whole_text,
        {
            "-0.5": "0",
            "1e7": "10000000",
            "15.99": "15",
            "1e20": "1" + "0" * 20,
            None: None,
        },
    )


def test_parses_multiple_date_formats(check):
    valid = [
        "2026-09-05T10:00",
        "20260905",
        "5-Sep-2026",
        "05-SEPTEMBER-2026",
        " 5  sept\xa02026 ",
        "5 September, 2026",
    ]
    invalid = [
        "September 5, 2026",
        "March 2026",
        "31-Feb-2026",
        "2026-9-5",
        "5-Sep 2026",
        "5 Set 2026",
        "0000-01-01",
        "",
    ]
    check(
        times.free_form_date,
        {**dict.fromkeys(valid, date(2026, 9, 5)), **dict.fromkeys(invalid)},
    )


def test_converts_timestamps_to_utc_including_pre_epoch(check):
    cases = {
        "1969/12/31 20:59:59": "1969-12-31 23:59",
        "2025-03-09 23:30:00": "2025-03-10 02:30",
        "2025-02-29 00:00:00": None,
    }
    check(
        lambda column: times.format_utc(
            times.parse_local_timestamp(column, lit(-3 * times.SECONDS_PER_HOUR))
        ),
        cases,
    )
