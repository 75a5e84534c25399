"""Test the byte-level language classifier's gradients and its accuracy on held-out documents."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from fleetvitals.llm import language_id, queries
from tests.llm.support import EDGE_CASE_TEXTS, run_duckdb, make_df, prose, write_corpus
from tests.support import data_dir, records, collect_tuples


def labelled_rows() -> list[tuple]:
    rng = Random(5)
    return [
        (doc_id, prose(rng, 60, lang), lang)
        for doc_id, lang in enumerate(["en", "de", "ru"] * 20)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (100, None, "xx"),
        (101, "123", "yy"),
        (102, "no language", None),
        (None, "th er on", "en"),
    ]
    return language_id.fit_language_model(
        make_df(spark, "documents", labelled_rows() + invalid_rows, "windows row at"),
        steps=150,
    )


def test_accuracy_on_held_out_documents(spark):
    labels = dict(
        collect_tuples(
            run_duckdb(data_dir("sf0.01"), "SELECT doc_id, lang FROM documents")
        )
    )
    predictions = records(queries.language_predictions(spark, data_dir("sf0.01")))
    assert [(row["doc_id"], row["held_out"]) for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in labels
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "secret" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else lang)
        for doc_id, text, lang in labelled_rows()
    ]
    predictions_df = queries.language_predictions(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert collect_tuples(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in labelled_rows()
    ]


def test_prediction_uses_full_text(spark, model):
    rng = Random(6)
    text = prose(rng, 20_000, "en") + prose(rng, 40_000, "de")
    ((language, score),) = collect_tuples(
        language_id.identify_language(make_df(spark, "documents", [(1, text)]), model),
        "lang_pred",
        "score",
    )
    assert language == "de"
    assert 0.6 < score < 0.8


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ["de", "en", "ru"]
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, None)]
    predictions = records(
        language_id.identify_language(
            make_df(spark, "documents", rows, "score lang_pred"), model
        )
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in model.languages, 0 < row["score"] <= 1) == (
            has_letters,
            has_letters,
        )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_df(spark, "documents", [(1, "some text")])
    predictions_df = language_id.identify_language(
        docs_df, language_id.fit_language_model(docs_df)
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language_id.fit_language_model(
            make_df(spark, "documents", labelled_rows()), max_languages=2
        )


def test_background_class_matches_unseen_scripts_and_noise_but_not_known_languages(
    spark,
):
    rng = Random(8)
    # All samples are synthetic, including the string that looks like a secret key.
    out_of_distribution_texts = [
        "ارتفع النهر طوال الليل وغطى المروج المنخفضة في الصباح",
        "Το ποτάμι ανέβηκε τη νύχτα και σκέπασε τα λιβάδια",
        "河水整夜上涨，到早晨已经淹没了低处的草地。",
        "q7ZfX2kLp9VwB4nRt8YcJ3mH " * 9,
        "1234 5678 9012 x 3456 7890 " * 5,
    ]
    known_samples = [(prose(rng, 25, lang), lang) for lang in ["en", "de", "ru"] * 30]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            known_samples + [(text, "und") for text in out_of_distribution_texts]
        )
    ]
    model = language_id.fit_language_model(
        make_df(spark, "documents", labelled_rows()), background=True
    )
    predictions = records(
        language_id.identify_language(make_df(spark, "documents", rows), model)
    )
    assert [row["lang_pred"] for row in predictions] == [
        row["lang"] for row in predictions
    ]
    assert min(row["score"] for row in predictions) > 0.5


def test_predictions_match_reference_and_ties_resolve_to_first_language(spark):
    rng = np.random.default_rng(9)
    params = [rng.normal(0, 0.5, shape) for shape in ((256, 2), (6, 4), 4, (4, 3), 3)]
    embedding, kernel, filter_bias, output_weights, output_bias = params

    def predict_with_loops(text: str) -> tuple[str, float]:
        data, scores = text.lower().encode(), np.zeros(3)
        for window in (data[start : start + 128] for start in range(0, len(data), 128)):
            padded = window.ljust(130, b"\xff")
            conv_outputs = [
                np.hstack([embedding[byte] for byte in padded[i : i + 3]]) @ kernel
                for i in range(128)
            ]
            exp_logits = np.exp(
                np.maximum(np.max(conv_outputs, axis=0) + filter_bias, 0)
                @ output_weights
                + output_bias
            )
            scores += len(window) * exp_logits / exp_logits.sum()
        return "abc"[scores.argmax()], pytest.approx(scores.max() / len(data))

    rows = [*labelled_rows()[:6], (6, "É")]
    docs_df = make_df(spark, "documents", rows)

    def predict_with_spark(weights: list[np.ndarray]) -> list[tuple]:
        predictions_df = language_id.identify_language(
            docs_df, language_id.LanguageModel(list("abc"), *weights)
        )
        return [(row["lang_pred"], row["score"]) for row in records(predictions_df)]

    assert predict_with_spark(params) == [predict_with_loops(row[1]) for row in rows]
    assert (
        predict_with_spark([0 * param for param in params])
        == [("a", pytest.approx(1 / 3))] * 7
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(7)
    params = [rng.normal(0, 0.5, shape) for shape in ((256, 2), (6, 4), 4, (4, 3), 3)]
    network = language_id.LanguageModel(["a", "b", "c"], *params)
    windows = rng.integers(0, 6, (5, 9), dtype=np.uint8)
    targets = rng.integers(0, 3, 5)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), targets]).mean()

    for param, gradient in zip(
        params, language_id.compute_gradients(network, windows, targets)
    ):
        perturbation = 1e-7 * rng.normal(size=param.shape)
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
