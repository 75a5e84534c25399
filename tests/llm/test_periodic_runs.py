"""Test periodic run detection against a brute-force reference implementation. All texts are synthetic."""

from __future__ import annotations

import time
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from fleetvitals.llm import periodic_runs
from tests.llm.support import EDGE_CASE_TEXTS, make_df, prose
from tests.support import records


def reference_runs(
    words: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Find runs by checking every period at every offset, reporting each span with its smallest period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        spans = boundaries.reshape(-1, 2) + [0, period]
        for start, stop in spans[
            np.diff(spans).ravel() >= max(min_length, min_repeats * period)
        ].tolist():
            periods.setdefault((start, stop - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def nested_repeats(rng: Random, depth: int) -> list[int]:
    if not depth:
        return rng.choices(
            range(rng.choice([2, 3, 50])), k=rng.choice([1, 2, 5, 9, 17, 33])
        )
    words = []
    for _ in range(rng.randint(1, 3)):
        unit = nested_repeats(rng, depth - 1)
        words += (unit * 9)[
            : rng.choice(
                [len(unit), 3 * len(unit) - 1, 3 * len(unit), rng.randrange(200)]
            )
        ]
    return words


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@pytest.mark.parametrize("limits", [(24, 3), (1, 3), (10, 5)])
def test_scan_runs_matches_reference(limits):
    rng = Random(3)
    for words in [
        fibonacci_word(3000),
        *(nested_repeats(rng, i % 4) for i in range(600)),
    ]:
        actual = sorted(
            periodic_runs.scan_runs(words, *limits), key=lambda run: run[::2]
        )
        assert actual == reference_runs(words, *limits)


def test_detects_long_period_with_exactly_three_repeats_at_any_offset():
    for period in (16, 17, 31, 32, 33, 63, 64, 65):
        for start in range(130):
            words = [*range(1000, 1000 + start), *list(range(period)) * 3, -1]
            assert list(periodic_runs.scan_runs(words)) == [(start, 3 * period, period)]


def test_run_is_emitted_as_soon_as_it_ends():
    words = iter([1, 2] * 12 + [3, 4, 5])
    assert next(periodic_runs.scan_runs(words)) == (0, 24, 2)
    assert list(words) == [4, 5]


def test_slowdown_on_adversarial_input_is_bounded():
    def time_scan(words: list[int]) -> float:
        start_time = time.process_time()
        list(periodic_runs.scan_runs(words))
        return time.process_time() - start_time

    baseline_seconds = time_scan(Random(1).choices(range(100), k=40_000))
    for words in ([0] * 40_000, ([0] * 10_000 + [1]) * 4, fibonacci_word(40_000)):
        assert time_scan(words) < 20 * baseline_seconds


@pytest.mark.parametrize("limits", [(24, 3), (5, 4)])
def test_collapsed_text_matches_reference(spark, limits):
    rng = Random(4)
    sequences = (
        [f"w{word}é" for word in nested_repeats(rng, i % 4)] for i in range(200)
    )
    texts = [
        "".join(rng.choice([" ", "\n", "\t\r "]) + word for word in words)
        for words in sequences
    ]
    texts += [
        *EDGE_CASE_TEXTS[:-1],
        "x " * 23,
        "x " * 23,
        "x " * 24,
        prose(rng, 3000) * 3,
        "a\xa0b " * 30,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "y " * 30)]
    result = periodic_runs.find_runs(
        make_df(spark, "documents", rows, "runs collapsed"), "text", *limits
    )
    result = records(result.withColumn("best", periodic_runs.most_repeated_run("runs")))
    assert len(result) == len(rows)
    for row in result:
        words = (row["text"] or "").encode().split()
        runs = reference_runs(words, *limits)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert row["collapsed"].encode() == reference_collapse(words, runs)
        most_repeated = max(
            runs, key=lambda run: Fraction(run[1], run[2]), default=None
        )
        assert (row["best"] and tuple(row["best"].values())) == most_repeated


def test_long_text_is_scanned_without_truncation(spark):
    (row,) = periodic_runs.find_runs(
        make_df(spark, "documents", [(1, EDGE_CASE_TEXTS[-1] + " end" * 30)])
    ).collect()
    assert row.runs == [(0, 150_000, 9973), (150_000, 30, 1)]
    assert len(row.collapsed.split()) == 9974


def test_handles_blank_batches_and_empty_tables(spark):
    result_df = periodic_runs.find_runs(
        make_df(spark, "documents", [(1, None), (2, " ")])
    )
    assert [(row.runs, row.collapsed) for row in result_df.collect()] == [([], "")] * 2
    assert periodic_runs.find_runs(make_df(spark, "documents", [])).collect() == []
