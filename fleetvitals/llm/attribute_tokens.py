"""Score HTML elements from the names in their attributes, using learned weights for hashed tokens.

Each name is tokenized into words, word stems and the full name, so 'commentlist' shares features with 'comments' while
'has-sidebar' can differ from 'sidebar'. Ids and classes use separate hash namespaces, as do headings, inline elements
and blocks: a heading's id is usually derived from its text, and an inline 'comment' is usually syntax-highlighted code.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from fleetvitals.llm.learning import Adam, sigmoid

# Indices into the feature vector returned by `TokenModel.judge`.
BY_CLASS, BY_ID, WORST_WORD, CONTAINER, UNKNOWN_WORDS, UNKNOWN_ID_WORDS = range(6)

_NUM_BUCKETS = 2**18
_STEM_LENGTHS = (3, 5)
_WORD_PATTERN = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+")
_MIN_ELEMENTS = 5
_TRAINING_STEPS = 150
_REGULARIZATION = 0.3


class ElementAttributes(NamedTuple):
    """An element's ``kind`` (block, heading or inline), ``classes`` (including role and itemprop) and ``id``."""

    kind: str = ""
    classes: str = ""
    id: str = ""


@dataclass(frozen=True)
class TokenModel:
    """Two weights per hash bucket seen in training: one predicts main text, the other the article container."""

    weights: dict[int, tuple[float, float]]

    def judge(self, attributes: ElementAttributes) -> list[float]:
        """Return the attributes' log-odds contributions and out-of-vocabulary word counts; all zeros if they are empty."""
        features = [0.0] * 6
        for attribute_name, score_idx, oov_idx in (
            ("classes", BY_CLASS, UNKNOWN_WORDS),
            ("id", BY_ID, UNKNOWN_ID_WORDS),
        ):
            for buckets in _hash_attribute_tokens(attributes, attribute_name):
                main_score, container_score = map(
                    sum, zip(*(self.weights.get(bucket, (0, 0)) for bucket in buckets))
                )
                features[score_idx] += main_score
                features[WORST_WORD] = min(features[WORST_WORD], main_score)
                features[CONTAINER] += container_score
                features[oov_idx] += len(buckets) > 1 and buckets[0] not in self.weights
        return features


def fit_token_model(
    attributes: Sequence[ElementAttributes], counts: np.ndarray
) -> TokenModel:
    """Fit two L2-regularized logistic regressions. ``counts`` has total, main-text and container elements per entry."""
    rows = [
        list(
            chain(
                *_hash_attribute_tokens(attrs, "classes"),
                *_hash_attribute_tokens(attrs, "id"),
            )
        )
        for attrs in attributes
    ]
    row_idx = np.repeat(np.arange(len(rows)), list(map(len, rows)))
    token_buckets = np.fromiter(chain(*rows), int)
    # Leave rare tokens out of the vocabulary so that the trees also see unknown tokens during training.
    is_frequent = (
        np.bincount(token_buckets, counts[row_idx, 0], _NUM_BUCKETS)[token_buckets]
        >= _MIN_ELEMENTS
    )
    row_idx, (buckets, col_idx) = row_idx[is_frequent], np.unique(
        token_buckets[is_frequent], return_inverse=True
    )
    weights = np.zeros((2, len(buckets)))
    for coef, positives in zip(weights, counts[:, 1:].T):
        bias = np.log(
            (positives.sum() + 1) / (counts[:, 0].sum() - positives.sum() + 1)
        )
        optimizer = Adam([coef])
        for step in range(_TRAINING_STEPS):
            error = (
                counts[:, 0]
                * sigmoid(bias + np.bincount(row_idx, coef[col_idx], len(rows)))
                - positives
            )
            optimizer.step(
                [
                    np.bincount(col_idx, error[row_idx], len(coef))
                    + _REGULARIZATION * coef
                ],
                0.3 * (1 - step / _TRAINING_STEPS),
            )
    return TokenModel(dict(zip(buckets.tolist(), map(tuple, weights.T.tolist()))))


def _hash_attribute_tokens(
    attributes: ElementAttributes, attribute_name: str
) -> list[list[int]]:
    """Return hash buckets in groups: one per word (the word first, then its stems) and one per full name."""
    token_groups = []
    for name in getattr(attributes, attribute_name).split():
        words = [word.lower() for word in _WORD_PATTERN.findall(name)]
        token_groups += [
            [word, *(f"{word[:length]}*{length}" for length in _STEM_LENGTHS)]
            for word in words
        ]
        token_groups.append([f"={'-'.join(words)}"])
    namespace = f"{attributes.kind} {attribute_name} "
    return [
        [zlib.crc32((namespace + token).encode()) % _NUM_BUCKETS for token in group]
        for group in token_groups
    ]
