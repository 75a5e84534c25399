"""Document quality grading using ordinal regression with a cumulative logit link (McCullagh, JRSS B 1980).

A single weight vector over hashed text features scores each document. Ordered thresholds convert the score to
``P(grade >= g) = sigmoid(score - threshold[g])`` for every grade, so the probabilities are always consistent across
grades. The model is fitted on a bounded sample of rated documents; inference is a row-wise map.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, size, sort_array

from fleetvitals.llm.batches import (
    bounded_slices,
    flatten_text_bytes,
    lengths_to_offsets,
    map_text_batches,
    struct_array,
    with_struct_fields,
)
from fleetvitals.llm.hashing import mix64
from fleetvitals.llm.learning import Adam, sigmoid
from fleetvitals.llm.sampling import labelled_sample
from fleetvitals.runtime import measured

_BUCKET_BITS = 20
# The first hash buckets are reserved for the repeated n-gram ratios at these n-gram lengths.
_REPEAT_LENGTHS = (2, 4, 8)
# Token prefixes of these byte lengths are also counted, so rare words with a common stem share a weight.
_STEM_BYTES = (4, 6)
_SPACE, _WORD, _SIGN = range(3)
_ENTRIES_PER_BATCH = 2**18


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model: ascending ``grades``, ``thresholds`` for all but the first, and non-zero ``weights`` by bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    def tail_probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return ``P(grade >= g)`` with one row per document and one column per grade."""
        weights = np.zeros(2**_BUCKET_BITS, np.float32)
        weights[self.buckets] = self.weights
        return sigmoid(
            features.times(weights)[:, None]
            - np.concatenate(([-np.inf], self.thresholds))
        )


@dataclass(frozen=True)
class SparseFeatures:
    """CSR matrix: row ``r`` spans ``offsets[r]:offsets[r + 1]`` of ``buckets`` (column indices) and ``values``."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights.take(self.buckets) * self.values, self.offsets[:-1], dtype=float
        )

    def rows(self, row_slice: slice) -> SparseFeatures:
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        entry_slice = slice(offsets[0], offsets[-1])
        return SparseFeatures(
            offsets - offsets[0], self.buckets[entry_slice], self.values[entry_slice]
        )


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    sample_size: int = 8000,
    sparsity: float = 0.002,
    steps: int = 150,
    sample_features: int = 2**24,
) -> OrdinalModel:
    """Fit an ordinal model on at most ``sample_size`` rows of ``ratings`` (``doc_id``, numeric ``grade``).

    If the sampled texts have more than ``sample_features`` features in total, the longest are dropped.
    ``sparsity`` scales an L1 penalty that favours a few predictive words over many spurious ones. Null grades and
    ratings with no matching document are ignored. If the sample has a single grade, the model always predicts it;
    if the sample is empty, the model predicts grade 0.
    """

    def featurize_batch(texts: pa.Array) -> pa.Array:
        features = extract_hashed_features(texts)
        offsets = features.offsets.astype(np.int32)
        list_arrays = {
            name: pa.ListArray.from_arrays(offsets, getattr(features, name))
            for name in ("buckets", "values")
        }
        return struct_array(**list_arrays)

    features_col = map_text_batches(
        featurize_batch, "text", "buckets array<int>, values array<float>"
    )
    sample_df = with_struct_fields(
        labelled_sample(docs, ratings, "grade", sample_size), features_col
    ).drop("text")
    sample_df, metrics = measured(
        sample_df, sizes=sort_array(collect_list(size("buckets")))
    )
    sizes = np.array([*metrics["sizes"], sample_features + 1])
    table = sample_df.filter(
        size("buckets") < int(sizes[np.cumsum(sizes) > sample_features][0])
    ).toArrow()
    grades, ranks = np.unique(
        table["grade"].to_numpy().astype(float), return_inverse=True
    )
    if len(grades) < 2:
        return OrdinalModel(
            grades if len(grades) else np.zeros(1),
            np.zeros(0),
            np.zeros(0, int),
            np.zeros(0),
        )
    buckets, values = (table[name].combine_chunks() for name in ("buckets", "values"))
    encoded_buckets = buckets.flatten().dictionary_encode()
    features = SparseFeatures(
        buckets.offsets.to_numpy(),
        encoded_buckets.indices.to_numpy(),
        values.flatten().to_numpy(),
    )
    weights, thresholds = _fit(
        features,
        len(encoded_buckets.dictionary),
        ranks,
        sparsity / np.sqrt(len(ranks)),
        steps,
    )
    return OrdinalModel(
        grades,
        thresholds,
        encoded_buckets.dictionary.to_numpy()[weights != 0],
        weights[weights != 0],
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and the ``kept`` flag.

    A document is kept if its tail probability is at least ``min_probability``. Null and blank texts have no features,
    so they are graded from the thresholds alone and are never kept. All rows are preserved, including duplicates, and
    empty input gives empty output. Existing columns with the output names are overwritten.
    """

    def grade_batch(texts: pa.Array) -> pa.Array:
        features = extract_hashed_features(texts)
        tail_probs = np.pad(model.tail_probabilities(features), ((0, 0), (0, 1)))
        min_grade_prob = tail_probs[:, np.searchsorted(model.grades, min_grade)]
        keep_mask = (min_grade_prob >= min_probability) & (
            np.diff(features.offsets) > len(_REPEAT_LENGTHS)
        )
        return struct_array(
            expected_grade=-np.diff(tail_probs) @ model.grades,
            tail_probability=min_grade_prob,
            kept=keep_mask,
        )

    return with_struct_fields(
        docs,
        map_text_batches(
            grade_batch,
            text_col,
            "expected_grade double, tail_probability double, kept boolean",
        ),
    )


def extract_hashed_features(texts: pa.Array) -> SparseFeatures:
    """Return repeated n-gram ratios and square-rooted token and stem frequencies for each untruncated text."""
    doc_indices, token_hashes, stem_hashes = _tokenize(texts)
    token_counts = np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1)
    num_reserved = len(_REPEAT_LENGTHS)
    buckets = np.maximum(
        np.vstack((token_hashes, stem_hashes)) >> (64 - _BUCKET_BITS), num_reserved
    ).astype(np.int64)
    token_keys = doc_indices << _BUCKET_BITS | buckets
    repeat_keys = np.add.outer(
        np.arange(len(texts)) << _BUCKET_BITS, np.arange(num_reserved)
    ).ravel()
    all_keys = np.concatenate(
        (repeat_keys, token_keys[0], token_keys[1:][stem_hashes != token_hashes])
    )
    unique_keys, counts = np.unique(all_keys, return_counts=True)
    row_indices, bucket_indices = np.divmod(unique_keys, 2**_BUCKET_BITS)
    offsets = lengths_to_offsets(np.bincount(row_indices))
    values = np.sqrt(counts / token_counts[row_indices]).astype(np.float32)

    # Each pass doubles the n-gram length. Salt hashes with the document index so only in-document repeats count.
    ngram_hashes = token_hashes + mix64(doc_indices.astype(np.uint64))
    for slot, length in enumerate(_REPEAT_LENGTHS):
        ngram_hashes = mix64(ngram_hashes[: -length // 2]) + ngram_hashes[length // 2 :]
        ngram_ids = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
        is_repeat = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) == 0
        values[offsets[:-1] + slot] = (
            np.bincount(doc_indices[: len(is_repeat)][is_repeat], minlength=len(texts))
            / token_counts
        )
    return SparseFeatures(offsets, bucket_indices.astype(np.int32), values)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, hash and stem hashes of every token.

    A token is either a run of ASCII punctuation or a word with A-Z lowercased.
    """
    class_lookup = np.full(256, _WORD, np.uint8)
    (
        class_lookup[list(string.punctuation.encode())],
        class_lookup[list(string.whitespace.encode())],
    ) = (_SIGN, _SPACE)
    data, offsets = flatten_text_bytes(texts)
    byte_classes = class_lookup.take(data)
    is_boundary = np.append(np.diff(byte_classes, prepend=np.uint8(_SPACE)) != 0, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    positions = np.arange(len(data)) - np.repeat(starts, np.diff(boundaries))
    lowercased = np.frombuffer(bytes(range(256)).lower(), np.uint8).take(data)
    # A token hash is the sum of its (position, byte) hashes, so any stem hash is a difference of prefix sums.
    prefix_sums = np.cumulative_sum(
        mix64((positions << 8 | lowercased).view(np.uint64)), include_initial=True
    )
    starts, ends = np.stack((starts, boundaries[1:]))[:, byte_classes[starts] != _SPACE]
    doc_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return (
        doc_indices,
        prefix_sums[ends] - prefix_sums[starts],
        prefix_sums[np.minimum(np.add.outer(_STEM_BYTES, starts), ends)]
        - prefix_sums[starts],
    )


def _fit(
    features: SparseFeatures,
    num_features: int,
    ranks: np.ndarray,
    l1_penalty: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the L1-penalised likelihood. Threshold gaps are learned in log space to keep the thresholds ordered."""
    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    prior_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    weights = np.zeros(num_features, np.float32)
    threshold_params = np.concatenate((prior_logits[:1], np.log(np.diff(prior_logits))))
    weight_optimizer = Adam([weights])
    threshold_optimizer = Adam([threshold_params])
    batches = [
        (features.rows(row_slice), row_slice)
        for row_slice in bounded_slices(np.diff(features.offsets), _ENTRIES_PER_BATCH)
    ]

    def get_threshold_gaps() -> np.ndarray:
        return np.concatenate((threshold_params[:1], np.exp(threshold_params[1:])))

    for step in range(steps):
        scores = np.concatenate([batch.times(weights) for batch, _ in batches])
        score_grads, threshold_grads = compute_loss_gradients(
            scores, np.cumsum(get_threshold_gaps()), ranks
        )
        weight_grads = sum(
            np.bincount(
                batch.buckets,
                np.repeat(score_grads[row_slice], np.diff(batch.offsets))
                * batch.values,
                num_features,
            )
            for batch, row_slice in batches
        )
        lr_scale = 1 - step / steps
        weight_optimizer.step([weight_grads], 2 * lr_scale, shrinkage=l1_penalty)
        threshold_optimizer.step(
            [
                np.cumsum(threshold_grads[::-1])[::-1]
                * np.concatenate(([1], get_threshold_gaps()[1:]))
            ],
            0.1 * lr_scale,
        )
    return weights, np.cumsum(get_threshold_gaps())


def compute_loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the mean negative log-likelihood of ``ranks`` with respect to scores and thresholds."""
    edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
    lower, upper = edges[ranks], edges[ranks + 1]
    prob_below = sigmoid(lower - scores)
    prob_above = sigmoid(scores - upper)
    gap_term = 1 / np.expm1(upper - lower)
    edge_grads = np.bincount(ranks, prob_below + gap_term, len(edges))
    edge_grads -= np.bincount(ranks + 1, prob_above + gap_term, len(edges))
    return (prob_above - prob_below) / len(ranks), edge_grads[1:-1] / len(ranks)
