"""Detect and collapse periodic runs of words using online dynamic programming over sparse diagonals.

The diagonal for a *lag* counts the consecutive words that match the word ``lag`` positions earlier. For each word, the
diagonals at the lags of its earlier occurrences are incremented. All other diagonals end, and any that is long enough
is emitted as a run immediately.

Two optimizations keep the running time near linear without affecting the results: words outside any repeated n-gram
are skipped, and a long lag is only tracked once it has matched a full period. Each row is processed independently.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from fleetvitals.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    struct_array,
    with_struct_fields,
)
from fleetvitals.llm.hashing import mix64

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
# Lags up to this value are tracked from their first match.
_MAX_SHORT_LAG = 16
# Parameters of the polynomial rolling hash that prefilters long lags. Collisions only affect performance.
_BASE, _MODULUS = 1_000_003, 2**31 - 1


def find_runs(
    docs: DataFrame, text: str = "text", min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add the periodic ``runs`` in each full text, sorted by start and then period, and the ``collapsed`` text.

    Words are split on ASCII whitespace and indexed from 0. A run (``start``, ``length``, ``period``) is a maximal span
    whose smallest period is ``period``, with at least ``min_length`` words and ``min_repeats`` repetitions. Collapsing
    drops every word that lies in a run after its first period, and joins the remaining words with single spaces.

    Null and blank texts have no runs and collapse to an empty string. All rows are kept, including duplicates, and
    empty input gives empty output. Existing ``runs`` and ``collapsed`` columns are replaced.
    """
    if min_repeats < 3:
        raise ValueError("A run must repeat at least three times.")

    def process_batch(texts: pa.Array) -> pa.Array:
        words, offsets = _split_words(texts)
        word_ids = words.dictionary_encode().indices.to_numpy()
        # Lower bound on a run's diagonal length, regardless of its period.
        min_diagonal_length = max(
            min_length - min_length // min_repeats, min_repeats - 1
        )
        batch_runs = [
            (span_start + start, length, period)
            for span_start, span_stop in _find_repeated_spans(
                word_ids, offsets, min_diagonal_length
            )
            for start, length, period in scan_runs(
                word_ids[span_start:span_stop].tolist(), min_length, min_repeats
            )
        ]
        start, length, period = (
            np.array(sorted(batch_runs, key=lambda run: run[::2]), np.int64)
            .reshape(-1, 3)
            .T
        )
        run_offsets = np.searchsorted(start, offsets)
        runs = struct_array(
            start=start - np.repeat(offsets[:-1], np.diff(run_offsets)),
            length=length,
            period=period,
        )
        keep_mask = ~_coverage_mask(start + period, start + length, len(words))
        collapsed = pc.binary_join(
            _to_list_array(
                lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
            ),
            " ",
        )
        return struct_array(runs=_to_list_array(run_offsets, runs), collapsed=collapsed)

    return with_struct_fields(
        docs, map_text_batches(process_batch, text, _RESULT_SCHEMA)
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are no runs."""

    def select_best(best: Column, run: Column) -> Column:
        return when(run.length * best.period > best.length * run.period, run).otherwise(
            best
        )

    return aggregate(runs, get(runs, 0), select_best)


def scan_runs(
    words: Iterable[int], min_length: int = 24, min_repeats: int = 3
) -> Iterator[tuple[int, int, int]]:
    """Yield each run's start, length and period as soon as the word following it is read."""
    history, active = _WordHistory(), {}

    def emit_finished_runs(extended: dict[int, int]) -> Iterator[tuple[int, int, int]]:
        # A period and its multiples end together and span the same words, so keep the smallest lag for each length.
        periods = {
            active[lag] + lag: lag
            for lag in sorted(active.keys() - extended.keys(), reverse=True)
        }
        for length, period in periods.items():
            if length >= min_length and length >= min_repeats * period:
                yield len(history.words) - length, length, period

    for word in words:
        extended = {
            lag: active.get(lag, 0) + 1 for lag in history.lags_of(word, active)
        }
        if not active.keys() <= extended.keys():
            yield from emit_finished_runs(extended)
        history.append(word)
        active = history.with_long_lags(extended)
    yield from emit_finished_runs({})


class _WordHistory:
    """The words read so far, with an index from each word to its positions."""

    def __init__(self):
        self.words: list[int] = []
        self._places: dict[int, list[int]] = defaultdict(list)
        self._prefix_hashes, self._powers = [0], [1]

    def lags_of(self, word: int, active: Iterable[int]) -> list[int]:
        """Return the short lags and ``active`` long lags at which the next word matches an earlier one."""
        current_pos = len(self.words)
        positions = self._places[word]
        short_lags = [
            current_pos - pos
            for pos in positions[bisect_left(positions, current_pos - _MAX_SHORT_LAG) :]
        ]
        return short_lags + [
            lag for lag in active if lag > _MAX_SHORT_LAG and self.words[-lag] == word
        ]

    def append(self, word: int) -> None:
        self._places[word].append(len(self.words))
        self.words.append(word)
        self._prefix_hashes.append((self._prefix_hashes[-1] * _BASE + word) % _MODULUS)
        self._powers.append(self._powers[-1] * _BASE % _MODULUS)

    def with_long_lags(self, active: dict[int, int]) -> dict[int, int]:
        """Add to ``active`` the long lags at which the last word recurs and a full period has matched.

        For each power of two n, every n-th word looks back 2n words. A run of three periods always has such a word in
        its third period.
        """
        num_words = len(self.words)
        positions = self._places[self.words[-1]]
        lookback = min(2 * (num_words & -num_words), num_words // 2)
        if lookback <= _MAX_SHORT_LAG:
            return active
        # By the Fine-Wilf periodicity lemma, a lag within the match length of a shorter lag cannot be a minimal period.
        lag_cutoff = max(
            [
                _MAX_SHORT_LAG,
                *(length for lag, length in active.items() if lag <= _MAX_SHORT_LAG),
            ]
        )
        last = num_words - 1
        for pos in reversed(
            positions[
                bisect_left(positions, last - lookback) : bisect_left(
                    positions, last - lag_cutoff
                )
            ]
        ):
            lag = last - pos
            if self._may_repeat(lag) and not any(
                other_lag <= lag <= length for other_lag, length in active.items()
            ):
                active[lag] = self._matched(lag)
        return active

    def _may_repeat(self, lag: int) -> bool:
        start_hash, mid_hash, end_hash = (
            self._prefix_hashes[-1 - periods * lag] for periods in (2, 1, 0)
        )
        return (
            end_hash - mid_hash - (mid_hash - start_hash) * self._powers[lag]
        ) % _MODULUS == 0

    def _matched(self, lag: int) -> int:
        words, pos = self.words, len(self.words) - 1
        while pos >= lag and words[pos] == words[pos - lag]:
            pos -= 1
        return len(words) - 1 - pos


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and the offset of each text within it."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    non_empty = pc.binary_length(parts.flatten()).to_numpy() > 0
    return (
        parts.flatten().filter(non_empty),
        lengths_to_offsets(non_empty)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ],
    )


def _find_repeated_spans(
    word_ids: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> Iterator[tuple[int, int]]:
    """Return the spans covered by n-grams whose hash repeats within a text. Every run lies inside one such span."""
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    hashes = mix64((text_ids << 32 | word_ids).astype(np.uint64))
    hashed_width = 1
    while hashed_width < ngram_size:
        step = min(hashed_width, ngram_size - hashed_width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        hashed_width = hashed_width + step
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    starts = order[np.concatenate((duplicates, duplicates + 1))]
    labels = np.where(
        _coverage_mask(starts, starts + ngram_size, len(word_ids)), text_ids + 1, 0
    )
    boundaries = np.flatnonzero(np.diff(labels, prepend=0, append=0)).tolist()
    return (
        (start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if labels[start]
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:-1]
        > 0
    )


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
