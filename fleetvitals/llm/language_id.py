"""Language identification using a small byte-level convolutional network.

Each text is lower-cased and split into fixed-size byte windows. Each window passes through byte embeddings, filters of
several widths, max pooling and a softmax. The text's probabilities are the length-weighted average over all its
windows, so mixed-language text gets a low score. Training uses a bounded sample; prediction is a row-wise map.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetvitals.llm.batches import (
    flatten_text_bytes,
    lengths_to_offsets,
    map_text_batches,
    concat_ranges,
    struct_array,
    with_struct_fields,
)
from fleetvitals.llm.learning import Adam, softmax
from fleetvitals.llm.sampling import stratified_sample

UNDETERMINED = "und"
WINDOW_BYTES = 128

# This byte never occurs in valid UTF-8.
_PAD_TOKEN = 0xFF
# Small enough for the activations to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 16
_TRAINING_BATCH_SIZE = 64
_MIN_NOISE_WINDOWS = 1000
# Alphabets for random keys and numbers, followed by the inclusive code point ranges of letters in common scripts: Greek,
# Cyrillic, Armenian, Hebrew, Arabic, Indic scripts, Thai, Georgian, Ethiopic, kana, Han and Hangul.
_KEY_ALPHABETS = (
    string.digits,
    string.hexdigits,
    string.ascii_letters,
    string.ascii_letters + string.digits + "+/",
)
_SCRIPT_RANGES = "3B1-3C9 430-44F 561-586 5D0-5EA 627-64A 905-D39 E01-E2E 10D0-10F0 1200-135A 3041-30FA 4E00-9FFF AC00-D7A3"


@dataclass(frozen=True)
class LanguageModel:
    """Network weights. ``kernel`` has one column per filter, with narrower filters zero-padded to the widest one."""

    languages: list[str]
    embedding: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the embedded input patches for the convolution, indexed by position and window."""
        kernel_width = len(self.kernel) // self.embedding.shape[1]
        padded = np.full(
            (windows.shape[1] + kernel_width - 1, len(windows)), _PAD_TOKEN, np.uint8
        )
        padded[: windows.shape[1]] = windows.T
        embedded = self.embedding.take(
            sliding_window_view(padded, kernel_width, axis=0), axis=0
        )
        return embedded.reshape(windows.shape[1], len(windows), -1)

    def responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, len(self.kernel)) @ self.kernel).reshape(
            *patches.shape[:2], -1
        )

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and language probabilities for the max-pooled filter responses."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, softmax(hidden @ self.output + self.output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        batches = (
            windows[start : start + _INFERENCE_BATCH_SIZE]
            for start in range(0, len(windows), _INFERENCE_BATCH_SIZE)
        )
        return self.classify(
            np.concatenate(
                [self.responses(self.patches(batch)).max(axis=0) for batch in batches]
            )
        )[1]


def fit_language_model(
    labelled_df: DataFrame,
    docs_per_language: int = 1000,
    windows_per_doc: int = 8,
    max_languages: int = 500,
    filter_widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    embedding_size: int = 8,
    steps: int = 600,
    seed: int = 0,
    background: bool = False,
) -> LanguageModel:
    """Fit a language classifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Samples at most ``docs_per_language`` texts per language, keyed on ``doc_id``, and ``windows_per_doc`` evenly spaced
    windows per text. Raises an error if there are more than ``max_languages`` languages. If no rows are usable, the
    model has no languages. Increase the number of filters and steps to distinguish dozens of languages.

    With ``background``, the model also learns an `UNDETERMINED` class from random keys, numbers and text in other
    scripts. Otherwise such text is assigned to the closest language, often with a high score.
    """
    docs_df = labelled_df.select("doc_id", "text", "lang")
    sample_df = stratified_sample(
        docs_df, "lang", docs_per_language, col("doc_id"), max_languages
    )
    windows_col = map_text_batches(
        lambda texts: _sample_windows(texts, windows_per_doc), "text", "binary"
    )
    table = (
        sample_df.select("lang", windows_col.alias("windows"))
        .filter(F.length("windows") > 0)
        .toArrow()
    )
    table = table.sort_by([("lang", "ascending"), ("windows", "ascending")])
    data, offsets = flatten_text_bytes(table["windows"].combine_chunks())
    languages, class_ids = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )

    rng = np.random.default_rng(seed)
    windows = data.reshape(-1, WINDOW_BYTES)
    targets = np.repeat(class_ids, np.diff(offsets) // WINDOW_BYTES)
    if background and len(languages):
        noise = _generate_noise_windows(rng, max(len(windows) // 3, _MIN_NOISE_WINDOWS))
        # Oversample small samples so that labelled windows always make up three quarters of the training data.
        oversampled_indices = np.arange(max(len(windows), 3 * len(noise))) % len(
            windows
        )
        windows = np.vstack((windows[oversampled_indices], noise))
        targets = np.append(
            targets[oversampled_indices], np.full(len(noise), len(languages))
        )
        languages = np.append(languages, UNDETERMINED)
    kernel_mask = (
        np.arange(max(filter_widths) * embedding_size)[:, None]
        < np.repeat(filter_widths, filters_per_width) * embedding_size
    )
    model = LanguageModel(
        languages=languages.tolist(),
        embedding=rng.normal(0, 0.5, (256, embedding_size)).astype(np.float32),
        kernel=(rng.normal(0, 0.2, kernel_mask.shape) * kernel_mask).astype(np.float32),
        filter_bias=np.zeros(kernel_mask.shape[1], np.float32),
        output=rng.normal(0, 0.1, (kernel_mask.shape[1], len(languages))).astype(
            np.float32
        ),
        output_bias=np.zeros(len(languages), np.float32),
    )
    if len(languages) > 1:
        _train(model, kernel_mask, windows, targets, steps, rng)
    return model


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, replacing any columns with those names.

    Predictions use the full text and no other column. Texts that are null or contain no letters are `UNDETERMINED` with
    score 0, as are all texts if the model has no languages. Ties are broken by language name. All rows are preserved,
    including duplicates, and empty input produces empty output.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        class_ids = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if model.languages and has_letter.any():
            windows, window_lengths, window_offsets = _split_into_windows(
                texts.filter(has_letter)
            )
            weighted_probs = np.add.reduceat(
                model.probabilities(windows) * window_lengths[:, None],
                window_offsets[:-1],
            )
            class_ids[has_letter], scores[has_letter] = weighted_probs.argmax(
                axis=1
            ), weighted_probs.max(axis=1) / weighted_probs.sum(axis=1)
        return struct_array(lang_pred=labels.take(class_ids), score=scores)

    return with_struct_fields(
        docs_df,
        map_text_batches(predict_batch, text_col, "lang_pred string, score double"),
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()], bool)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded windows covering all texts, each window's unpadded byte length, and each text's window offsets."""
    data, offsets = flatten_text_bytes(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(-(-lengths // WINDOW_BYTES))
    windows = np.full((window_offsets[-1], WINDOW_BYTES), _PAD_TOKEN, np.uint8)
    windows.ravel()[concat_ranges(window_offsets[:-1] * WINDOW_BYTES, lengths)] = data
    return windows, (windows != _PAD_TOKEN).sum(axis=1), window_offsets


def _sample_windows(texts: pa.Array, max_windows: int) -> pa.Array:
    windows, _, window_offsets = _split_into_windows(texts)
    counts = np.minimum(np.diff(window_offsets), max_windows) * _has_letter(texts)
    indices_per_text = (
        np.linspace(start, stop - 1, count, dtype=int)
        for start, stop, count in zip(window_offsets, window_offsets[1:], counts)
    )
    return pa.array(
        [windows[indices].tobytes() for indices in indices_per_text], pa.binary()
    )


def _generate_noise_windows(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate windows of random words, half from the key and number alphabets and half from the script ranges.

    A labelled language written in one of those scripts remains distinguishable from this noise.
    """
    code_point_ranges = (
        [int(code, 16) for code in span.split("-")] for span in _SCRIPT_RANGES.split()
    )
    script_alphabets = [np.arange(first, last + 1) for first, last in code_point_ranges]
    key_alphabets = [
        np.frombuffer(alphabet.encode(), np.uint8) for alphabet in _KEY_ALPHABETS
    ]
    texts = []
    for i in range(count):
        alphabets = script_alphabets if i % 2 else key_alphabets
        letters = rng.choice(alphabets[rng.integers(len(alphabets))], WINDOW_BYTES)
        code_points = np.where(
            rng.random(WINDOW_BYTES) < rng.uniform(0, 0.2), ord(" "), letters
        )
        texts.append(code_points.astype("<u4").tobytes().decode("utf-32-le"))
    windows, _, window_offsets = _split_into_windows(pa.array(texts))
    return windows[window_offsets[:-1]]


def _train(
    model: LanguageModel,
    kernel_mask: np.ndarray,
    windows: np.ndarray,
    targets: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the model in place to minimise cross-entropy. ``kernel_mask`` marks the weights within each filter's width."""
    optimizer = Adam(
        [
            model.embedding,
            model.kernel,
            model.filter_bias,
            model.output,
            model.output_bias,
        ]
    )
    for step in range(steps):
        batch_indices = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
        # Truncate most batches so that the model also learns to classify texts of only a few words.
        length = int(rng.choice([8, 16, 32, 64, WINDOW_BYTES]))
        batch = windows[batch_indices, : length + 1]
        batch[:, length:] = _PAD_TOKEN
        embedding_grad, kernel_grad, *other_grads = compute_gradients(
            model, batch, targets[batch_indices]
        )
        optimizer.step(
            [embedding_grad, kernel_grad * kernel_mask, *other_grads],
            rate=0.02 * (1 - step / steps),
        )


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to the model's weight arrays, in field order."""
    patches = model.patches(windows)
    responses = model.responses(patches)
    hidden, logits_grad = model.classify(responses.max(axis=0))
    logits_grad[np.arange(len(targets)), targets] -= 1
    logits_grad /= len(targets)
    pooled_grad = (logits_grad @ model.output.T) * (hidden > 0)

    # Max pooling propagates the gradient only to the position of each filter's maximum response.
    max_positions = responses.argmax(axis=0)
    window_indices = np.arange(len(windows))[:, None]
    kernel_grad = np.einsum(
        "wfk,wf->kf", patches[max_positions, window_indices], pooled_grad
    )
    embedding_size = model.embedding.shape[1]
    kernel_width = len(model.kernel) // embedding_size
    padded = np.pad(
        windows, ((0, 0), (0, kernel_width - 1)), constant_values=_PAD_TOKEN
    )
    patch_bytes = padded[
        window_indices[..., None], max_positions[..., None] + np.arange(kernel_width)
    ].astype(int)
    flat_indices = patch_bytes[..., None] * embedding_size + np.arange(embedding_size)
    embedding_grad = np.bincount(
        flat_indices.ravel(),
        (pooled_grad[..., None] * model.kernel.T).ravel(),
        model.embedding.size,
    )
    return [
        embedding_grad.reshape(-1, embedding_size),
        kernel_grad,
        pooled_grad.sum(axis=0),
        hidden.T @ logits_grad,
        logits_grad.sum(axis=0),
    ]
