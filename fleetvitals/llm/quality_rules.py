"""Quality filtering using two fixed rules and boosted trees over full-text statistics.

Monotonic constraints ensure that more symbols, capitals, exclamations or repetition never raise a document's score.
The trees are fitted on a bounded sample of labelled documents; scoring is a row-wise map.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetvitals.llm.batches import (
    flatten_text_bytes,
    map_text_batches,
    struct_array,
    with_struct_fields,
)
from fleetvitals.llm.boosting import BoostedTrees, fit_trees
from fleetvitals.llm.learning import sigmoid
from fleetvitals.llm.sampling import labelled_sample

# Maps each character-count statistic to the ASCII characters it counts.
_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:",
    "n_exclamations": "!?",
    "n_spaces": string.whitespace,
}
_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_CHARACTERS,
)
_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in _STATISTIC_COLUMNS)

# (numerator, denominator) -> monotonic constraint on the score (-1: decreasing, 1: increasing, 0: unconstrained).
RATIO_FEATURE_CONSTRAINTS = {
    ("n_symbols", "n_words"): -1,
    ("n_exclamations", "n_words"): -1,
    ("n_capitals", "word_chars"): -1,
    ("n_digits", "word_chars"): -1,
    ("n_repeat_words", "n_words"): -1,
    ("n_doubled_words", "n_words"): -1,
    ("n_dup_lines", "n_lines"): -1,
    ("n_distinct_words", "n_words"): 1,
    ("word_chars", "n_words"): 0,
    ("n_stops", "n_words"): 0,
    ("n_words", "n_lines"): 0,
}


def fit_quality_trees(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> BoostedTrees:
    """Fit boosted trees on at most ``sample_size`` rows of ``labels`` (``doc_id``, ``quality``; above 0 is good).

    Null labels and labels with no matching document are ignored. With no training data, the model accepts every
    document.
    """
    stats_col = map_text_batches(
        lambda texts: struct_array(**compute_text_statistics(texts)),
        "text",
        _STATISTICS_SCHEMA,
    )
    sample_df = with_struct_fields(
        labelled_sample(docs, labels, "quality", sample_size), stats_col
    )
    table = sample_df.select(
        (col("quality") > 0).alias("good"), *_STATISTIC_COLUMNS
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    features = _compute_ratio_features(
        {name: table[name].to_numpy() for name in _STATISTIC_COLUMNS}
    )
    return fit_trees(
        features,
        table["good"].to_numpy(),
        list(RATIO_FEATURE_CONSTRAINTS.values()),
        depth=3,
        feature_share=0.6,
    )


def score_quality(
    docs: DataFrame,
    model: BoostedTrees,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add the `compute_text_statistics` columns, ``base_failed``, ``quality_score`` (0 to 1) and the ``kept`` flag.

    A document fails the base rules if it has too few words (including null or empty text) or if too many of its words
    are in repeated trigrams. All rows are preserved, including duplicates, and empty input gives empty output.
    Existing columns with the output names are overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        counts = compute_text_statistics(texts)
        word_counts = counts["n_words"]
        base_failed = (word_counts < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * word_counts
        )
        scores = sigmoid(model.log_odds(_compute_ratio_features(counts)))
        return struct_array(
            **counts,
            base_failed=base_failed,
            quality_score=scores,
            kept=~base_failed & (scores >= min_score),
        )

    schema = (
        f"{_STATISTICS_SCHEMA}, base_failed boolean, quality_score double, kept boolean"
    )
    return with_struct_fields(docs, map_text_batches(score_batch, text_col, schema))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact counts for each text, splitting words on ASCII whitespace and lines on line feeds.

    ``word_chars`` counts code points in words, ``n_doubled_words`` counts words equal to the previous word, and
    ``n_repeat_words`` counts words in a trigram that occurs more than once in the text. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    """
    num_docs = len(texts)
    counts = _count_characters(texts)
    counts["word_chars"] = pc.utf8_length(texts).to_numpy() - counts["n_spaces"]

    doc_indices, line_ids = _factorize_pieces(pc.split_pattern(texts, "\n"))
    counts["n_lines"] = np.bincount(doc_indices, minlength=num_docs)
    counts["n_dup_lines"] = np.bincount(
        doc_indices[~_is_first_occurrence(line_ids)], minlength=num_docs
    )

    doc_indices, word_ids = _factorize_pieces(pc.ascii_split_whitespace(texts))
    counts["n_words"] = np.bincount(doc_indices, minlength=num_docs)
    counts["n_distinct_words"] = np.bincount(
        doc_indices[_is_first_occurrence(word_ids)], minlength=num_docs
    )
    counts["n_doubled_words"] = np.bincount(
        doc_indices[1:][word_ids[1:] == word_ids[:-1]], minlength=num_docs
    )
    # Documents never share a word ID, so a trigram spanning a document boundary is never counted as repeated.
    trigram_ids = _factorize_pairs(
        _factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True
    counts["n_repeat_words"] = np.bincount(
        doc_indices[in_repeated_trigram], minlength=num_docs
    )
    return {name: counts[name] for name in _STATISTIC_COLUMNS}


def _compute_ratio_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in RATIO_FEATURE_CONSTRAINTS
        ]
    )


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    num_classes = len(_COUNTED_CHARACTERS) + 1
    class_lookup = np.full(256, num_classes - 1, np.uint8)
    for class_id, characters in enumerate(_COUNTED_CHARACTERS.values()):
        class_lookup[list(characters.encode())] = class_id
    data, offsets = flatten_text_bytes(texts)
    bin_indices = np.repeat(
        np.arange(len(texts)) * num_classes, np.diff(offsets)
    ) + class_lookup.take(data)
    return dict(
        zip(
            _COUNTED_CHARACTERS,
            np.bincount(bin_indices, minlength=len(texts) * num_classes)
            .reshape(-1, num_classes)
            .T,
        )
    )


def _factorize_pieces(segment_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and ID of each non-blank segment. Equal segments within a document share an ID."""
    segments = segment_lists.flatten()
    doc_indices = pc.list_parent_indices(segment_lists)
    is_non_blank = pc.and_not(pc.not_equal(segments, ""), pc.ascii_is_space(segments))
    doc_indices = doc_indices.filter(is_non_blank).to_numpy()
    return doc_indices, _factorize_pairs(
        doc_indices,
        segments.filter(is_non_blank).dictionary_encode().indices.to_numpy(),
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based ID in order of first appearance."""
    return pd.factorize(first * (int(second.max(initial=0)) + 1) + second)[0]


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0
